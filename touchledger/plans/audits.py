"""Data quality checks for the input tables, attribution credit and channel report."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import create_local_df, union_all
from touchledger.functions.labels import normal_form
from touchledger.functions.numeric import round_float_noise, sum_or_zero, sum_columns
from touchledger.operators.batching import DEFAULT_BATCH_SIZE
from touchledger.operators.events import conversion_datetime, session_datetime
from touchledger.operators.journeys import with_journey_flag
from touchledger.operators.ordered import Fold, OrderedGroups
from touchledger.operators.phase_model import get_known_channels
from touchledger.operators.report import (
    CHANNEL_DAY_KEY,
    CREDIT_RANGE,
    enrich_credit,
    with_cost,
)
from touchledger.operators.skew import lookup
from touchledger.operators.timelines import compute_journey_lengths
from touchledger.operators.training import (
    DEFAULT_FRACTION,
    with_training_flag,
    sample_size,
    get_training_ids,
)
from touchledger.scratch import materialize, new_scratch_path
from touchledger.session import run_concurrently
from touchledger.sources import schemas
from touchledger.sources.constraints import count_violations
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import TableSpec
from touchledger.sources.tables import Table

log = logging.getLogger(__name__)

VALIDATED_TABLES = (
    schemas.SESSIONS,
    schemas.CONVERSIONS,
    schemas.COSTS,
    schemas.ATTRIBUTION,
    schemas.SESSION_FEED,
    schemas.CONVERSION_FEED,
    schemas.COST_FEED,
)
VIOLATIONS = TableSpec(
    "constraint_violations",
    {
        "table_name": "STRING",
        "rule": "STRING",
        "column_name": "STRING",
        "violations": "BIGINT",
    },
    key=("table_name", "rule", "column_name"),
)
# Tolerance bounds for checking that a conversion's credit sums to 1.
WHOLE_ORDER = (0.99, 1.01)


def validate_constraints(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count nulls, duplicate keys and malformed dates and times in the tables and their feeds.

    The counts are published as ``constraint_violations``. Use ``get_table_validity`` to see which tables passed.
    """
    inputs = Inputs(spark, data_dir)
    violation_counts = union_all(
        count_violations(inputs.read(spec), spec) for spec in VALIDATED_TABLES
    )
    published_counts = Table(
        spark, output_dir or new_scratch_path(spark), VIOLATIONS
    ).replace(violation_counts)
    for table_name, passed in get_table_validity(published_counts).items():
        log.info("%s %s its checks", table_name, "passed" if passed else "failed")
    return published_counts


def get_table_validity(violations: DataFrame) -> dict[str, bool]:
    """Map each table in a ``validate_constraints`` result to whether it has no violations."""
    return dict(
        sorted(violations.groupBy("table_name").agg(F.max("violations") == 0).collect())
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned cost, credit and training records, and credit for sessions outside the conversion's journey."""
    inputs = Inputs(spark, data_dir)
    conversions = inputs.conversions.withColumnRenamed("user_id", "buyer_id")
    in_journey = (F.col("user_id") == F.col("buyer_id")) & (
        session_datetime() < conversion_datetime()
    )
    credit_issues = F.array(
        F.when(F.isnull("user_id"), "credit_without_session"),
        F.when(F.isnull("buyer_id"), "credit_without_conversion"),
        F.when(~in_journey, "credit_outside_journey"),
    )
    credit = enrich_credit(inputs.credit, inputs.sessions, conversions, "left")
    orphan_costs = inputs.costs.join(inputs.sessions, "session_id", "left_anti")
    orphan_training_ids = get_training_ids(inputs.training).join(
        inputs.conversions, "conv_id", "left_anti"
    )
    return union_all(
        [
            credit.select(
                F.explode(credit_issues).alias("issue"), "conv_id", "session_id"
            ).dropna(subset="issue"),
            orphan_costs.select(
                F.lit("cost_without_session").alias("issue"), "session_id"
            ),
            orphan_training_ids.select(
                F.lit("training_without_conversion").alias("issue"), "conv_id"
            ),
        ]
    )


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions duplicated under a different id, which double-count credit and cost.

    Among sessions that match on every other column, the one with the lowest id is treated as the original.
    """
    inputs = Inputs(spark, data_dir)
    dedup_key = F.struct(*inputs.sessions.drop("session_id").columns)
    sessions = inputs.sessions.withColumn("fingerprint", F.md5(F.to_json(dedup_key)))
    # A plain count uses hash aggregation, so only the few groups with duplicates need sorting afterwards.
    duplicate_keys = materialize(
        sessions.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    matched_sessions = materialize(
        lookup(
            sessions, duplicate_keys, "fingerprint", "left_semi", spread_by="session_id"
        )
    )
    groups = OrderedGroups.of(matched_sessions, ["fingerprint"], ["session_id"]).fold(
        original_id=Fold(F.min, "session_id")
    )
    duplicates = groups.rows().filter(F.col("session_id") != F.col("original_id"))
    return with_cost(duplicates, inputs.costs).select(
        "session_id", "original_id", "user_id", *CHANNEL_DAY_KEY, "cost"
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversions that are unattributed because they have no journey, each with the likely reason.

    Either the user has no session before the conversion but has later ones, has sessions under an id that differs in
    case or leading/trailing spaces (returned as ``probable_user_id``), or has no sessions at all.
    """
    inputs = Inputs(spark, data_dir)
    normalized_id = F.lower(F.trim("user_id")).alias("loose_id")
    unmatched_conversions = materialize(
        with_journey_flag(inputs.conversions, inputs.sessions).filter(
            ~F.col("has_journey")
        )
    )
    user_id_lookup = (
        inputs.sessions.select("user_id")
        .distinct()
        .groupBy(normalized_id)
        .agg(F.min("user_id").alias("spelling"))
    )
    joined_df = lookup(
        unmatched_conversions.select("*", normalized_id),
        user_id_lookup,
        "loose_id",
        "left",
        spread_by="conv_id",
    )
    has_sessions = F.isnotnull("first_seen")
    reason = F.when(has_sessions, "sessions_came_later").when(
        F.isnotnull("spelling"), "id_spelt_differently"
    )
    return joined_df.select(
        "conv_id",
        "user_id",
        "revenue",
        reason.otherwise("no_sessions").alias("reason"),
        F.when(~has_sessions, F.col("spelling")).alias("probable_user_id"),
    )


def channel_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag channel labels that fragment the report or match no model rule, and suggest their canonical channel."""
    inputs = Inputs(spark, data_dir)
    known_channels = get_known_channels(inputs.rules)
    known_channels_df = create_local_df(
        spark, [(label,) for label in known_channels], "label STRING"
    )
    canonical_labels = known_channels_df.groupBy(
        normal_form("label").alias("normal_form")
    ).agg(F.min("label").alias("meant"))
    label_totals = (
        with_cost(inputs.sessions, inputs.costs)
        .groupBy("channel_name")
        .agg(F.count("*").alias("sessions"), *sum_columns("cost"))
    )
    joined_df = label_totals.withColumn(
        "normal_form", normal_form("channel_name")
    ).join(canonical_labels, "normal_form", "left")
    is_known = F.col("channel_name").isin(known_channels)
    return joined_df.select(
        "channel_name",
        "normal_form",
        F.when(is_known, "known")
        .when(F.isnotnull("meant"), "variant")
        .otherwise("unknown")
        .alias("status"),
        F.when(is_known, F.col("channel_name"))
        .otherwise(F.col("meant"))
        .alias("known_channel"),
        "sessions",
        "cost",
    )


def run_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Count the rows at each stage of a run, for monitoring, without building the journeys."""
    inputs = Inputs(spark, data_dir)
    is_scored = ~F.col("in_training")
    journey_stats_df = with_training_flag(
        compute_journey_lengths(inputs.sessions, inputs.conversions), inputs.training
    ).agg(
        F.count("*").alias("journeys"),
        sum_or_zero("journey_length").alias("journey_rows"),
        F.count_if("in_training").alias("training_journeys"),
        F.count_if(is_scored).alias("scored_journeys"),
        sum_or_zero(F.when(is_scored, F.col("journey_length"))).alias("scored_rows"),
    )
    session_count, conversion_count, journey_stats = run_concurrently(
        spark, inputs.sessions.count, inputs.conversions.count, journey_stats_df.first
    )
    counts = {
        "sessions": session_count,
        "conversions": conversion_count,
        **journey_stats.asDict(),
        "sample_size": sample_size(journey_stats.journeys, fraction),
        "batches": (journey_stats.scored_rows + batch_size - 1) // batch_size,
    }
    return create_local_df(spark, counts.items(), "stage STRING, n BIGINT")


def credit_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each conversion's credit sums to 1, to detect journeys split across batches or missing rows."""
    credit_totals = (
        Inputs(spark, data_dir)
        .credit.groupBy("conv_id")
        .agg(
            F.count("*").alias("credit_rows"),
            F.sum("ihc").alias("ihc_sum"),
            F.count_if(~F.col("ihc").between(0, 1)).alias("out_of_range_rows"),
        )
    )
    lower_bound, upper_bound = WHOLE_ORDER
    total = round_float_noise("ihc_sum")
    return credit_totals.withColumn(
        "status",
        F.when(total < lower_bound, "under")
        .when(total > upper_bound, "over")
        .otherwise("ok"),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked revenue with reported revenue by conversion date.

    Each conversion is credited, has no journey, is in the training set or is unscored. Credited revenue is also
    excluded from the report if its session is unknown or its channel-day total is outside ``CREDIT_RANGE``.
    """
    inputs = Inputs(spark, data_dir)
    credit_totals = (
        union_all([inputs.credit, _sum_reported_credit(inputs)])
        .groupBy("conv_id")
        .agg(*sum_columns("ihc", "reported_ihc"))
    )
    conversions = with_training_flag(
        with_journey_flag(inputs.conversions, inputs.sessions), inputs.training
    )
    status = (
        F.when(F.isnotnull("ihc"), "credited")
        .when(~F.col("has_journey"), "no_journey")
        .when(F.col("in_training"), "training")
        .otherwise("unscored")
    )

    def sum_attributed_revenue(credit_col: str) -> Column:
        return sum_or_zero(F.col(credit_col) * F.col("revenue"))

    return (
        conversions.join(credit_totals, "conv_id", "left")
        .groupBy("conv_date", status.alias("status"))
        .agg(
            F.count("*").alias("conversions"),
            F.sum("revenue").alias("booked_revenue"),
            sum_attributed_revenue("ihc").alias("credited_revenue"),
            sum_attributed_revenue("reported_ihc").alias("reported_revenue"),
        )
    )


def _sum_reported_credit(inputs: Inputs) -> DataFrame:
    """Return ``conv_id`` and ``reported_ihc`` for channel-days whose total credit is within ``CREDIT_RANGE``."""
    session_credit = lookup(
        inputs.credit, inputs.sessions, "session_id", spread_by="conv_id"
    )
    # The length prefix prevents composite key collisions when a value contains the delimiter.
    channel_day = F.concat_ws(
        ":", F.length("event_date"), "event_date", "channel_name"
    ).alias("channel_day")
    conversion_credit = materialize(
        session_credit.groupBy(channel_day, "conv_id").agg(
            F.sum("ihc").alias("reported_ihc")
        )
    )
    channel_day_totals = conversion_credit.groupBy("channel_day").agg(
        F.sum("reported_ihc").alias("total")
    )
    reported_days = channel_day_totals.filter(
        round_float_noise("total").between(*CREDIT_RANGE)
    )
    return lookup(
        conversion_credit,
        reported_days,
        "channel_day",
        "left_semi",
        spread_by="conv_id",
    ).drop("channel_day")
