"""Conversion propensity, customer value prediction and model-based attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.calendar import SECONDS_PER_DAY, parse_epoch_day
from touchledger.functions.numeric import coalesce_zero, round_float_noise
from touchledger.models.behaviour import (
    flag_pattern,
    label_sessions,
    build_user_snapshots,
)
from touchledger.models.odds import OddsModel
from touchledger.operators.events import with_conversion_second, with_session_second
from touchledger.operators.journeys import build_journey_groups
from touchledger.operators.ordered import Fold
from touchledger.operators.phase_model import DEFAULT_CONVERSION_TYPE, MODEL_INPUTS
from touchledger.scratch import materialize, new_scratch_path
from touchledger.sources.inputs import Inputs
from touchledger.sources.tables import Table

_KIND_LAYERS = {
    "engagement": ["flags"],
    "channel": ["channel_name"],
    "kind": ["flags", "channel_name"],
}

# Attribution is descriptive, so a weak prior keeps it near observed rates; forecasts need more smoothing against noise.
SESSION_EFFECTS = OddsModel("session_effect_model", _KIND_LAYERS, prior_trials=5)
PROPENSITY = OddsModel(
    "conversion_propensity_model",
    {**_KIND_LAYERS, "history": ["visit_band", "order_band"]},
    prior_trials=100,
)
REPURCHASE = OddsModel(
    "customer_value_model",
    {
        "recency": ["still_looking", "idle_band"],
        "visits": ["visit_band"],
        "orders": ["order_band"],
    },
    prior_trials=20,
)


def _publish_effects(
    model: OddsModel,
    effects_df: DataFrame,
    output_dir: str | None,
    conversion_type: str,
) -> DataFrame:
    """Overwrite the fitted effects for one conversion type, leaving other types intact, and read them back."""
    spark = effects_df.sparkSession
    table = Table(
        spark, output_dir or new_scratch_path(spark), model.spec
    ).create_if_absent()
    return table.replace_part("conv_type_id", conversion_type, effects_df)


def learned_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
) -> DataFrame:
    """Attribute each order to its sessions in proportion to their probability of converting within a day.

    The probability depends on a session's channel and engagement flags. The model is trained on all sessions,
    including those of users who never converted, and published as ``session_effect_model``.
    """
    inputs = Inputs(spark, data_dir)
    sessions_df = with_session_second(inputs.sessions)
    conversions_df = with_conversion_second(inputs.conversions)
    fitted_df = SESSION_EFFECTS.fit(
        label_sessions(sessions_df, conversions_df), F.col("followed")
    )
    effects_df = _publish_effects(
        SESSION_EFFECTS, fitted_df, output_dir, conversion_type
    )
    journeys = build_journey_groups(
        sessions_df, conversions_df, *MODEL_INPUTS
    ).with_columns(flags=flag_pattern())
    scored_journeys = journeys.transform(
        lambda df: SESSION_EFFECTS.predict(df, effects_df, "effect")
    )
    with_totals_df = scored_journeys.fold(total=Fold(F.sum, "effect")).rows()
    return with_totals_df.select(
        "conv_id",
        "session_id",
        "effect",
        (F.col("effect") / F.col("total")).alias("ihc"),
    )


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_date: str = "2023-09-01",
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
) -> DataFrame:
    """Predict the probability of an order within a day of each session on or after ``first_date``.

    The model is trained on sessions whose one-day label window closed before that date, and is published as
    ``conversion_propensity_model``. ``followed`` is the observed label for each ``probability``.
    """
    cutoff = parse_epoch_day(first_date) * SECONDS_PER_DAY
    inputs = Inputs(spark, data_dir)
    labeled_df = materialize(
        label_sessions(
            with_session_second(inputs.sessions),
            with_conversion_second(inputs.conversions),
        )
    )
    training_df = labeled_df.filter(F.col("session_second") < cutoff - SECONDS_PER_DAY)
    effects_df = _publish_effects(
        PROPENSITY,
        PROPENSITY.fit(training_df, F.col("followed")),
        output_dir,
        conversion_type,
    )
    scored_df = PROPENSITY.predict(
        labeled_df.filter(F.col("session_second") >= cutoff), effects_df, "probability"
    )
    return scored_df.select("session_id", F.col("followed").cast("int"), "probability")


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: str = "2023-09-01",
    horizon_days: int = 30,
) -> DataFrame:
    """Predict each known user's revenue over ``horizon_days`` from ``first_date``, to compare acquisition channels.

    The prediction is the user's purchase probability, based on recency, visits and orders, times the average revenue
    per buyer. Both are estimated from the period of the same length ending the day before ``first_date``.
    """
    start_day = parse_epoch_day(first_date)
    inputs = Inputs(spark, data_dir)
    sessions_df = with_session_second(inputs.sessions)
    conversions_df = with_conversion_second(inputs.conversions)
    prior_snapshots_df = build_user_snapshots(
        sessions_df, conversions_df, start_day - horizon_days, horizon_days
    )
    training_df = materialize(prior_snapshots_df.drop("user_id", "first_channel"))
    has_purchased = round_float_noise("revenue") > 0
    effects_df = materialize(REPURCHASE.fit(training_df, has_purchased))
    avg_buyer_revenue = (
        training_df.filter(has_purchased)
        .agg(coalesce_zero(round_float_noise(F.avg("revenue"))))
        .scalar()
    )
    scored_df = REPURCHASE.predict(
        build_user_snapshots(sessions_df, conversions_df, start_day, horizon_days),
        effects_df,
        "chance",
    )
    return scored_df.select(
        "user_id",
        "first_channel",
        F.col("revenue").alias("actual_revenue"),
        (F.col("chance") * avg_buyer_revenue).alias("predicted_revenue"),
    )
