"""Customer analytics by channel: new and repeat customers, acquisition cohorts and funnels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.frames import union_all
from touchledger.functions.calendar import SECONDS_PER_DAY, format_epoch_day, week_start
from touchledger.functions.numeric import is_flag_set, sum_columns
from touchledger.operators.events import (
    conversion_datetime,
    first_visit,
    with_conversion_second,
    with_session_second,
)
from touchledger.operators.report import enrich_credit, credited_revenue, with_cost
from touchledger.operators.skew import lookup
from touchledger.scratch import materialize
from touchledger.sources.inputs import Inputs


def _credit_sums() -> list[Column]:
    return [F.sum("ihc").alias("ihc"), F.sum(credited_revenue()).alias("ihc_revenue")]


def new_vs_repeat_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each channel's attributed conversions and revenue between first purchases and repeat purchases."""
    inputs = Inputs(spark, data_dir)
    first_conversions = inputs.conversions.groupBy("user_id").agg(
        F.min(F.struct(conversion_datetime(), "conv_id"))["conv_id"].alias("conv_id")
    )
    new_customer_labels = first_conversions.select(
        "conv_id", F.lit("new").alias("customer_type")
    )
    conversions = inputs.conversions.join(
        new_customer_labels, "conv_id", "left"
    ).fillna("repeat", ["customer_type"])
    credit = enrich_credit(inputs.credit, inputs.sessions.drop("user_id"), conversions)
    return credit.groupBy("channel_name", "customer_type").agg(
        F.count_distinct("conv_id").alias("conversions"),
        F.count_distinct("user_id").alias("customers"),
        *_credit_sums(),
    )


def view_through_credit(
    spark: SparkSession, data_dir: str, *, recent_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Split each channel's credit between clicks, impressions within the lookback window, and other impressions."""
    inputs = Inputs(spark, data_dir)
    sessions = with_session_second(inputs.sessions).drop("user_id")
    credit = enrich_credit(
        inputs.credit, sessions, with_conversion_second(inputs.conversions)
    )
    is_recent = (F.col("conversion_second") - F.col("session_second")).between(
        1, recent_seconds
    )
    is_click = ~is_flag_set("impression_interaction")
    interaction = (
        F.when(is_click, "click").when(is_recent, "recent_view").otherwise("other_view")
    )
    return credit.groupBy("channel_name", interaction.alias("interaction")).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("conv_id").alias("conversions"),
        *_credit_sums(),
    )


def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue and cost by acquisition channel and week, to show each cohort's payback period.

    Sessions are pre-aggregated by user and week, which limits each user to one row per week.
    """
    inputs = Inputs(spark, data_dir)

    def truncate_to_week(epoch_seconds_col: str) -> Column:
        return week_start(
            F.floor(F.col(epoch_seconds_col) / SECONDS_PER_DAY).cast("int")
        )

    user_weeks = materialize(
        with_cost(with_session_second(inputs.sessions), inputs.costs)
        .groupBy("user_id", truncate_to_week("session_second").alias("week"))
        .agg(first_visit().alias("first"), *sum_columns("cost"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            "first.channel_name",
            F.col("first.session_second").alias("arrived"),
            "week",
            "cost",
        )
    )
    is_first_week = F.col("week") == truncate_to_week("arrived")
    users = user_weeks.filter(is_first_week).drop("week", "cost")
    conversions = (
        lookup(
            with_conversion_second(inputs.conversions),
            users,
            "user_id",
            spread_by="conv_id",
        )
        .filter(F.col("conversion_second") > F.col("arrived"))
        .withColumn("week", truncate_to_week("conversion_second"))
    )
    cohort_weeks = (
        union_all([user_weeks.withColumn("arrives", is_first_week), conversions])
        .groupBy(
            "channel_name", truncate_to_week("arrived").alias("first_week"), "week"
        )
        .agg(
            F.count_if("arrives").alias("arrivals"),
            F.count("conv_id").alias("orders"),
            *sum_columns("revenue", "cost"),
        )
    )
    cumulative_window = Window.partitionBy("channel_name", "first_week").orderBy("week")
    return cohort_weeks.select(
        "channel_name",
        format_epoch_day(F.col("first_week")).alias("cohort_week"),
        ((F.col("week") - F.col("first_week")) / 7).cast("int").alias("week_number"),
        F.sum("arrivals").over(cumulative_window).alias("cohort_users"),
        "orders",
        F.sum("revenue").over(cumulative_window).alias("cumulative_revenue"),
        F.sum("cost").over(cumulative_window).alias("cumulative_cost"),
    )


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by first-touch channel at each stage: visit, holder engagement, closer engagement, paid conversion.

    Each stage must occur no earlier than the previous one, but may happen on any channel.
    """
    inputs = Inputs(spark, data_dir)
    sessions = with_session_second(inputs.sessions)

    def get_first_session_times(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.min("session_second").alias(output_col))

    first_holder_times = get_first_session_times(
        sessions.filter(is_flag_set("holder_engagement")), "held_at"
    )
    closer_sessions = lookup(
        sessions.filter(is_flag_set("closer_engagement")),
        first_holder_times,
        "user_id",
        spread_by="session_id",
    )
    first_closer_times = get_first_session_times(
        closer_sessions.filter(F.col("session_second") >= F.col("held_at")),
        "closing_at",
    )
    paid_conversions = with_conversion_second(inputs.conversions).filter(
        F.col("revenue") > 0
    )
    last_conversion_times = paid_conversions.groupBy("user_id").agg(
        F.max("conversion_second").alias("last_order_at")
    )

    users = sessions.groupBy("user_id").agg(
        first_visit()["channel_name"].alias("channel_name")
    )
    for stage_df in (first_holder_times, first_closer_times, last_conversion_times):
        users = users.join(stage_df, "user_id", "left")
    return users.groupBy("channel_name").agg(
        F.count("*").alias("users"),
        F.count("held_at").alias("held"),
        F.count("closing_at").alias("closing"),
        F.count_if(F.col("last_order_at") > F.col("closing_at")).alias("buyers"),
    )
