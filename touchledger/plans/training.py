"""Jobs that sample, inspect and validate the training set and fit phase weights from it."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import create_local_df, union_all
from touchledger.functions.numeric import coalesce_zero, sum_columns
from touchledger.operators.journeys import build_journey_rows, journey_record_columns
from touchledger.operators.merge import missing_values_reason
from touchledger.operators.ordered import Fold, Span
from touchledger.operators.phase_model import (
    DEFAULT_CONVERSION_TYPE,
    DEFAULT_RULE_SET,
    PHASES,
    PhaseModel,
    count_phase_journeys,
    load_rules,
    phase_weights,
)
from touchledger.operators.timelines import (
    build_buyer_timelines,
    is_session,
    select_sessions,
)
from touchledger.operators.training import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    sample_journeys,
    exclude_training,
)
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import run_concurrently
from touchledger.sources.inputs import TRAINING_SET_FOLDER, Inputs
from touchledger.sources.json_files import read_json_arrays, write_json_arrays
from touchledger.sources.schemas import TRAINING, TableSpec
from touchledger.sources.tables import Table
from touchledger.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

PHASE_WEIGHTS = TableSpec(
    "phase_weights",
    {
        "conv_type_id": "STRING",
        "phase": "STRING",
        "journeys": "BIGINT",
        "weight": "DOUBLE",
    },
    key=("conv_type_id", "phase"),
)
TRAINING_FILE_ORDER = ("conversion_id", "session_datetime", "session_id")


def training_set_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a fraction of the journeys, keeping each intact, and publish them as JSON training files.

    Replaces any existing training set. Returns the exported records.
    """
    inputs = Inputs(spark, data_dir)
    target = VersionedFolder(
        spark, f"{output_dir or new_scratch_path(spark)}/{TRAINING_SET_FOLDER}"
    )
    with scratch_scope(spark):
        sample = sample_journeys(inputs.sessions, inputs.conversions, fraction, seed)
        records_df = build_journey_rows(inputs.sessions, sample.conversions).select(
            journey_record_columns()
        )
        with target.replacing() as path:
            write_json_arrays(
                records_df, path, list(TRAINING.columns), TRAINING_FILE_ORDER
            )
    log.info("drew %d of %d journeys into %s", sample.size, sample.population, path)
    return read_json_arrays(spark, path, TRAINING)


def inspect_training_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct records in JSON training files, with a ``copies`` count and an ``is_complete`` flag."""
    records_df = read_json_arrays(spark, path, TRAINING)
    counts_df = records_df.groupBy(records_df.columns).agg(F.count("*").alias("copies"))
    return counts_df.withColumn(
        "is_complete", missing_values_reason(records_df.columns).isNull()
    )


def fit_phase_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
) -> DataFrame:
    """Fit phase weights on the training set and store them for the given conversion type."""
    journey_counts = count_phase_journeys(Inputs(spark, data_dir).training)
    rows = [
        (phase, journey_counts[phase], weight)
        for phase, weight in phase_weights(journey_counts).items()
    ]
    weights_df = create_local_df(
        spark, rows, "phase STRING, journeys BIGINT, weight DOUBLE"
    )
    table = Table(
        spark, output_dir or new_scratch_path(spark), PHASE_WEIGHTS
    ).create_if_absent()
    return table.replace_part("conv_type_id", conversion_type, weights_df)


def load_model(
    inputs: Inputs,
    rule_set: str = DEFAULT_RULE_SET,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
) -> PhaseModel:
    """Load the phase model with the weights stored in the data directory, fitting them if none are stored."""

    def load_or_fit_weights() -> dict[str, float]:
        df = inputs.find(PHASE_WEIGHTS)
        stored_rows = (
            []
            if df is None
            else df.filter(F.col("conv_type_id") == conversion_type).take(len(PHASES))
        )
        return {row.phase: row.weight for row in stored_rows} or phase_weights(
            count_phase_journeys(inputs.training)
        )

    return PhaseModel(
        *run_concurrently(
            inputs.spark,
            load_or_fit_weights,
            partial(load_rules, inputs.rules, rule_set),
        )
    )


def training_holdout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's share of the training rows with its share of the rows being scored.

    A ``share_ratio`` far from 1 indicates drift between the training set and current journeys.
    """
    inputs = Inputs(spark, data_dir)
    training_df = (
        inputs.training.select("conversion_id", "session_id", "channel_label")
        .dropna()
        .distinct()
    )
    timelines = build_buyer_timelines(
        inputs.sessions,
        exclude_training(inputs.conversions, inputs.training),
        "channel_name",
    )
    scored_df = select_sessions(
        timelines.fold(scored_rows=Fold(F.sum, (~is_session()).cast("int"), Span.AFTER))
    )
    split_dfs = [
        training_df.select("channel_label", F.lit(1).alias("training_rows")),
        scored_df.filter(F.col("scored_rows") > 0).select(
            F.col("channel_name").alias("channel_label"), "scored_rows"
        ),
    ]
    counts_df = materialize(
        union_all(split_dfs)
        .groupBy("channel_label")
        .agg(*sum_columns("training_rows", "scored_rows"))
    )
    [totals] = counts_df.agg(*sum_columns("training_rows", "scored_rows")).collect()
    share_cols = {
        f"{split}_share": coalesce_zero(
            F.try_divide(f"{split}_rows", F.lit(totals[f"{split}_rows"]))
        )
        for split in ("training", "scored")
    }
    return counts_df.withColumns(share_cols).withColumn(
        "share_ratio", F.try_divide("training_share", "scored_share")
    )
