"""Per-phase breakdowns of the credit that the three-phase model assigns to sessions and channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.journeys import build_numbered_journeys
from touchledger.operators.ordered import OrderedGroups
from touchledger.operators.phase_model import (
    DEFAULT_RULE_SET,
    MODEL_INPUTS,
    PHASES,
    load_rules,
    redistribute,
    with_phase_shares,
)
from touchledger.sources.inputs import Inputs

UNPAID_RULE_SET = "unpaid"


def _build_journeys(inputs: Inputs) -> OrderedGroups:
    return build_numbered_journeys(inputs.sessions, inputs.conversions, *MODEL_INPUTS)


def phase_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's initializer, holder and closer shares per journey, before redistribution."""
    shares_df = with_phase_shares(_build_journeys(Inputs(spark, data_dir))).rows()
    return shares_df.select(
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        "position",
        *(f"{phase}_share" for phase in PHASES),
    )


def _compare_redistributed_shares(
    inputs: Inputs, phase: str, rule_set: str
) -> DataFrame:
    rule = load_rules(inputs.rules, rule_set)[phase]
    redistributed = redistribute(
        with_phase_shares(_build_journeys(inputs).stored(), [phase]), {phase: rule}
    )
    return redistributed.rows().select(
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        F.col(f"{phase}_share").alias("share_before"),
        F.col(f"{phase}_credit").alias("share_after"),
    )


def redistribute_initializer(
    spark: SparkSession, data_dir: str, *, rule_set: str = UNPAID_RULE_SET
) -> DataFrame:
    """Redistribute initializer credit from the rule's channels to the earlier sessions that acquired the user."""
    return _compare_redistributed_shares(
        Inputs(spark, data_dir), "initializer", rule_set
    )


def redistribute_holder(
    spark: SparkSession, data_dir: str, *, rule_set: str = UNPAID_RULE_SET
) -> DataFrame:
    """Redistribute holder credit from the rule's channels to the journey's other sessions."""
    return _compare_redistributed_shares(Inputs(spark, data_dir), "holder", rule_set)


def redistribute_closer(
    spark: SparkSession, data_dir: str, *, rule_set: str = DEFAULT_RULE_SET
) -> DataFrame:
    """Redistribute closer credit from the rule's channels to later sessions whose closer share meets the threshold."""
    return _compare_redistributed_shares(Inputs(spark, data_dir), "closer", rule_set)


def channel_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's journey, first-touch, last-touch and assist counts, and its total share per phase."""
    shares_df = with_phase_shares(_build_journeys(Inputs(spark, data_dir))).rows()
    is_last_touch = F.col("position") == F.col("journey_length")
    journey_roles_df = shares_df.groupBy("user_id", "conv_id", "channel_name").agg(
        F.bool_or(F.col("position") == 1).alias("begins"),
        F.bool_or(is_last_touch).alias("ends"),
        F.bool_or(~is_last_touch).alias("assists"),
        *(F.sum(f"{phase}_share").alias(phase) for phase in PHASES),
    )
    return journey_roles_df.groupBy("channel_name").agg(
        F.count("*").alias("journeys"),
        F.count_if("begins").alias("first_touches"),
        F.count_if("ends").alias("last_touches"),
        F.count_if("assists").alias("assists"),
        *(F.sum(phase).alias(f"{phase}_orders") for phase in PHASES),
    )
