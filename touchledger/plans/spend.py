"""Spend planning: anomaly detection, forecasting, ROAS confidence intervals and budget allocation."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.calendar import (
    parse_epoch_day,
    format_epoch_day,
    epoch_day,
    is_real_date,
)
from touchledger.functions.numeric import (
    array_sum,
    coalesce_zero,
    ratio_or_null,
    round_float_noise,
    sum_or_zero,
    sum_columns,
)
from touchledger.models.budget import optimize_budgets
from touchledger.operators.events import (
    conversion_datetime,
    with_epoch_day,
    session_datetime,
)
from touchledger.operators.report import (
    CHANNEL_DAY_KEY,
    Ledger,
    enrich_credit,
    credited_revenue,
    aggregate_daily_spend,
    with_cost,
)
from touchledger.operators.skew import HotKeys
from touchledger.sources.inputs import Inputs

USUAL_DAYS = 28
MIN_USUAL_DAYS = 7
MIN_CURVE_DAYS = 10

_FORECAST_DAYS = 7
_BASELINE_DAYS = 28
_SEASON_WEEKS = 8
# Weekday factors are shrunk towards the mean with a prior equivalent to this many average weeks.
_SEASON_PRIOR_WEEKS = 3
# Number of highest-cost days in the history that are treated as price spikes and capped at the next highest cost.
_SPIKE_DAYS = 2


def unconverted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per channel and day on sessions with no subsequent conversion."""
    inputs = Inputs(spark, data_dir)
    last_conversions = inputs.conversions.groupBy("user_id").agg(
        F.max(conversion_datetime()).alias("last_order")
    )
    hot_keys = HotKeys.of(inputs.sessions, "user_id")
    sessions = hot_keys.lookup(
        with_cost(inputs.sessions, inputs.costs),
        last_conversions,
        "left",
        spread_by="session_id",
    )
    is_unconverted = F.isnull("last_order") | (
        F.col("last_order") <= session_datetime()
    )
    channel_days = sessions.groupBy(CHANNEL_DAY_KEY).agg(
        F.count("*").alias("sessions"),
        *sum_columns("cost"),
        F.count_if(is_unconverted).alias("unconverted_sessions"),
        sum_or_zero(F.when(is_unconverted, F.col("cost"))).alias("unconverted_cost"),
    )
    return channel_days.withColumn(
        "unconverted_share", ratio_or_null("unconverted_cost", "cost")
    )


def revenue_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's attributed revenue by the number of days from session to conversion.

    The report assigns revenue to the session date, so recent days are understated. ``cumulative_share`` is the
    fraction of a day's final revenue that is known after ``days_later`` days.
    """
    inputs = Inputs(spark, data_dir)
    sessions = inputs.sessions.filter(is_real_date("event_date")).drop("user_id")
    credit = enrich_credit(
        inputs.credit, sessions, inputs.conversions.filter(is_real_date("conv_date"))
    )
    lag_days = epoch_day("conv_date") - epoch_day("event_date")
    revenue_by_lag = (
        credit.filter(lag_days >= 0)
        .groupBy("channel_name", lag_days.alias("days_later"))
        .agg(F.sum(credited_revenue()).alias("ihc_revenue"))
    )
    channel_window = Window.partitionBy("channel_name")
    cumulative_revenue = F.sum("ihc_revenue").over(channel_window.orderBy("days_later"))
    return revenue_by_lag.withColumn(
        "cumulative_share",
        ratio_or_null(cumulative_revenue, F.sum("ihc_revenue").over(channel_window)),
    )


def spend_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Flag days on which a channel's spend spikes or drops relative to its median over the preceding four weeks."""
    inputs = Inputs(spark, data_dir)
    trailing_window = (
        Window.partitionBy("channel_name").orderBy("day").rangeBetween(-USUAL_DAYS, -1)
    )
    daily_spend = with_epoch_day(aggregate_daily_spend(inputs.sessions, inputs.costs))
    with_history = daily_spend.withColumn(
        "past", F.sort_array(F.collect_list("cost").over(trailing_window))
    )
    history_size = F.size("past")
    median = (
        F.get("past", F.shiftright(history_size - 1, 1))
        + F.get("past", F.shiftright(history_size, 1))
    ) / 2
    with_baseline = (
        with_history.filter(history_size >= MIN_USUAL_DAYS)
        .withColumn("usual_cost", median)
        .filter(round_float_noise("usual_cost") > 0)
    )
    ratio = F.try_divide("cost", "usual_cost")
    anomaly_type = F.when(round_float_noise(ratio) > factor, "spike").when(
        round_float_noise(ratio) < 1 / factor, "drop"
    )
    flagged = with_baseline.select(
        "channel_name",
        "date",
        "cost",
        "usual_cost",
        ratio.alias("ratio"),
        anomaly_type.alias("kind"),
    )
    return flagged.filter(F.isnotnull("kind"))


def channel_spend_forecast(
    spark: SparkSession, data_dir: str, *, first_date: str = "2023-09-24"
) -> DataFrame:
    """Forecast each channel's daily spend for the week starting on ``first_date``, alongside actual spend.

    The forecast is the mean of the last four weeks times a weekday factor from the last eight, both with price
    spikes capped. It only uses data from before ``first_date``.
    """
    inputs = Inputs(spark, data_dir)
    first_day = parse_epoch_day(first_date)
    history_days = 7 * _SEASON_WEEKS
    offset = F.col("day") - first_day
    cost_entry = F.when(
        offset.between(-history_days, _FORECAST_DAYS - 1), F.struct(offset, "cost")
    )
    channel_costs = (
        with_epoch_day(aggregate_daily_spend(inputs.sessions, inputs.costs))
        .groupBy("channel_name")
        .agg(
            F.map_from_entries(F.collect_list(cost_entry)).alias("costs"),
            F.min("day").alias("since"),
        )
    )

    def cost_at(day_offset: Column) -> Column:
        return coalesce_zero(F.try_element_at("costs", day_offset))

    def trailing_mean(history_col: str) -> Column:
        return (
            array_sum(F.slice(history_col, -_BASELINE_DAYS, _BASELINE_DAYS))
            / _BASELINE_DAYS
        )

    series = (
        channel_costs.filter(F.col("since") < first_day)
        .withColumn(
            "history", F.transform(F.sequence(F.lit(-history_days), F.lit(-1)), cost_at)
        )
        .withColumn("ceiling", F.get(F.sort_array("history", asc=False), _SPIKE_DAYS))
        .withColumn(
            "calm",
            F.transform(
                "history", lambda cost: F.greatest(F.least(cost, "ceiling"), F.lit(0.0))
            ),
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(_FORECAST_DAYS - 1))))
    )
    weekday_total = array_sum(
        F.filter("calm", lambda _, index: index % 7 == F.col("ahead") % 7)
    )
    normalized_weekday_total = F.try_divide(
        weekday_total, array_sum("calm") / history_days
    )
    weekday_factor = (normalized_weekday_total + _SEASON_PRIOR_WEEKS) / (
        _SEASON_WEEKS + _SEASON_PRIOR_WEEKS
    )
    return series.select(
        "channel_name",
        format_epoch_day(F.col("ahead") + first_day).alias("date"),
        cost_at(F.col("ahead")).alias("actual_cost"),
        trailing_mean("history").alias("baseline_cost"),
        coalesce_zero(trailing_mean("calm") * weekday_factor).alias("forecast_cost"),
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``ln(revenue) = intercept + elasticity * ln(cost)`` per channel, using days with positive spend and revenue.

    An elasticity below 1 means diminishing returns.
    """
    channel_days = with_epoch_day(Ledger.of(Inputs(spark, data_dir)).per_channel_day())
    observations = channel_days.select(
        "channel_name",
        round_float_noise("cost").alias("cost"),
        round_float_noise("ihc_revenue").alias("revenue"),
    )
    log_cols = F.ln("revenue"), F.ln("cost")
    r_squared = F.try_divide(
        F.regr_sxy(*log_cols) ** 2, F.regr_sxx(*log_cols) * F.regr_syy(*log_cols)
    )
    fits = (
        observations.filter((F.col("cost") > 0) & (F.col("revenue") > 0))
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("days"),
            F.regr_intercept(*log_cols).alias("intercept"),
            F.regr_slope(*log_cols).alias("elasticity"),
            # Floating-point error from merging partial aggregates can give constant revenue a nonzero variance.
            F.when(F.min("revenue") < F.max("revenue"), r_squared).alias("r_squared"),
            (F.min("cost") < F.max("cost")).alias("spend_varies"),
        )
    )
    return fits.filter((F.col("days") >= MIN_CURVE_DAYS) & F.col("spend_varies")).drop(
        "spend_varies"
    )


def roas_confidence_intervals(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95
) -> DataFrame:
    """Compute a confidence interval for each paid channel's ROAS, to distinguish real differences from noise.

    Each session is one observation. The delta method derives the ratio's standard error from moments aggregated
    in a single pass, whereas a bootstrap would need hundreds of passes.
    """
    channel_stats = (
        Ledger.of(Inputs(spark, data_dir))
        .per_session()
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("sessions"),
            F.var_pop("cost").alias("cost_variance"),
            F.var_pop("ihc_revenue").alias("revenue_variance"),
            F.covar_pop("cost", "ihc_revenue").alias("covariance"),
            *sum_columns("cost", "ihc_revenue"),
        )
    )
    roas = F.col("ihc_revenue") / F.col("cost")
    residual_variance = (
        F.col("revenue_variance")
        - 2 * roas * F.col("covariance")
        + roas**2 * F.col("cost_variance")
    )
    standard_error = F.sqrt(
        F.col("sessions") * F.greatest(residual_variance, F.lit(0.0))
    ) / F.col("cost")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * standard_error
    return channel_stats.filter(round_float_noise("cost") > 0).select(
        "channel_name",
        "sessions",
        roas.alias("roas"),
        (roas - margin).alias("roas_low"),
        (roas + margin).alias("roas_high"),
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, *, max_factor: float = 2.0
) -> DataFrame:
    """Propose a split of the current total budget across channels that maximizes revenue under diminishing returns.

    No channel's budget grows or shrinks by more than a factor of ``max_factor``.
    """
    sessions = Ledger.of(Inputs(spark, data_dir)).per_session()
    channel_totals = sessions.groupBy("channel_name").agg(
        *sum_columns("cost", "ihc_revenue")
    )
    return optimize_budgets(
        channel_totals.filter(
            (round_float_noise("cost") > 0) & (round_float_noise("ihc_revenue") > 0)
        ),
        max_factor,
    )
