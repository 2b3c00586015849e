"""External scorer integration: export requests, send them and process the responses."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.numeric import coalesce_zero
from touchledger.operators.batching import (
    DEFAULT_BATCH_SIZE,
    batch_id_for_row,
    batch_journey_records,
    scoring_requests,
    batch_whole_journeys,
)
from touchledger.operators.merge import upsert
from touchledger.operators.phase_model import (
    DEFAULT_CONVERSION_TYPE,
    DEFAULT_RULE_SET,
    load_rules,
)
from touchledger.operators.replies import (
    QUARANTINE,
    parse_responses,
    select_rejected_items,
    explode_responses,
    find_failed_batches,
    select_valid_entries,
    get_latest_entries,
)
from touchledger.operators.report import compute_credit_coverage
from touchledger.operators.timelines import compute_journey_lengths
from touchledger.operators.training import exclude_training
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import run_concurrently
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import ATTRIBUTION, SCORING_RESPONSES, TableSpec
from touchledger.sources.scorer_endpoint import (
    Endpoint,
    fetch_responses,
    http_endpoint,
    with_retries,
)
from touchledger.sources.tables import Table

log = logging.getLogger(__name__)

REQUESTS = TableSpec(
    "scoring_requests",
    {
        "batch_id": "BIGINT",
        "conv_type_id": "STRING",
        "row_count": "BIGINT",
        "first_conversion_id": "STRING",
        "first_session_id": "STRING",
        "body": "STRING",
        "part": "BIGINT",
    },
    key=("batch_id", "part"),
)

FAILED_REPLIES = TableSpec(
    "failed_scoring_responses",
    {**SCORING_RESPONSES.columns, "outcome": "STRING"},
    key=("response_id",),
    nullable=SCORING_RESPONSES.nullable,
)


def scoring_request_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rule_set: str = DEFAULT_RULE_SET,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
    keep_journeys_whole: bool = False,
) -> DataFrame:
    """Batch the journeys outside the training set and publish one JSON request per batch.

    With ``keep_journeys_whole``, a batch may exceed ``batch_size`` by any amount to avoid splitting a journey. A very
    large request then spans several rows, ordered by the additional ``part`` column.
    """
    inputs = Inputs(spark, data_dir)
    rules = load_rules(inputs.rules, rule_set)
    table = Table(spark, output_dir or new_scratch_path(spark), REQUESTS)
    with scratch_scope(spark):
        conversions = exclude_training(inputs.conversions, inputs.training)
        batched = batch_journey_records(
            inputs.sessions, conversions, batch_size, keep_journeys_whole
        )
        requests = table.replace(scoring_requests(batched, rules, conversion_type))
    return requests if keep_journeys_whole else requests.drop("part")


def journeys_to_resend(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rule_set: str = DEFAULT_RULE_SET,
    conversion_type: str = DEFAULT_CONVERSION_TYPE,
) -> DataFrame:
    """List journeys with sessions missing from both stored credit and responses, and publish requests for them.

    Training journeys are excluded. The new requests overwrite earlier ones and never split a journey. Their batch
    ids start after the highest in the response log, so old responses cannot be matched to them.
    """
    inputs = Inputs(spark, data_dir)
    rules = load_rules(inputs.rules, rule_set)
    response_keys = select_valid_entries(explode_responses(inputs.replies)).select(
        *ATTRIBUTION.key
    )
    credited = materialize(
        inputs.credit.select(*ATTRIBUTION.key).union(response_keys).distinct()
    )
    coverage = compute_credit_coverage(
        credited, inputs.sessions, exclude_training(inputs.conversions, inputs.training)
    )
    missing_rows = (F.col("journey_length") - F.col("credited_rows")).alias(
        "missing_rows"
    )
    incomplete = materialize(
        coverage.select("conv_id", "journey_length", missing_rows).filter(
            "missing_rows > 0"
        )
    )

    table = Table(spark, output_dir or new_scratch_path(spark), REQUESTS)
    [(max_batch_id,)] = inputs.replies.agg(
        F.greatest(F.max("batch_id"), F.lit(0))
    ).collect()
    with scratch_scope(spark):
        conversions = inputs.conversions.join(incomplete, "conv_id", "left_semi")
        batched = batch_journey_records(
            inputs.sessions, conversions, batch_size, keep_journeys_whole=True
        )
        renumbered = batched.withColumn("batch_id", F.col("batch_id") + max_batch_id)
        table.replace(scoring_requests(renumbered, rules, conversion_type))
    return incomplete.toDF("conversion_id", "journey_rows", "missing_rows")


def send_scoring_requests(
    spark: SparkSession,
    output_dir: str,
    *,
    url: str | None = None,
    key_variable: str | None = None,
    connections: int = 4,
    attempts: int = 3,
    batches_per_commit: int = 10_000,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Send the exported requests that have no successful response yet to a scorer, and log the responses.

    Pass either the scorer's ``url`` or a custom ``endpoint``. A rerun sends only the failed batches, and a new
    export starts a new log. Responses are committed incrementally, so a failure repeats at most
    ``batches_per_commit`` calls. Returns the number of new responses per outcome.
    """
    if (url is None) == (endpoint is None):
        raise ValueError("give the scorer's url or an endpoint, but not both")
    scorer = with_retries(endpoint or http_endpoint(url, key_variable), attempts)
    requests = Table(spark, output_dir, REQUESTS)
    export_tag = f"replies to {requests.current().folders[0]}"
    responses = Table(spark, output_dir, SCORING_RESPONSES).create_if_absent()
    # Response ids must keep increasing across logs, because merges keep the entry with the highest id.
    [(max_id,)] = responses.read().agg(coalesce_zero(F.max("response_id"))).collect()

    pending = requests.read()
    if responses.was_written_by(export_tag):
        successful = parse_responses(responses.read()).filter(F.col("outcome") == "ok")
        pending = pending.join(
            materialize(successful.select("batch_id")), "batch_id", "left_anti"
        )
    chunk_starts = pending.select(
        F.col("batch_id") - F.col("batch_id") % batches_per_commit
    ).distinct()
    for (chunk_start,) in sorted(chunk_starts.collect()) or [(0,)]:
        chunk = pending.filter(
            F.col("batch_id").between(chunk_start, chunk_start + batches_per_commit - 1)
        )
        write = (
            responses.append
            if responses.was_written_by(export_tag)
            else responses.replace
        )
        write(
            fetch_responses(chunk, scorer, connections).withColumn(
                "response_id", max_id + F.col("batch_id")
            ),
            export_tag,
        )
    new_responses = responses.read().filter(F.col("response_id") > max_id)
    return (
        parse_responses(new_responses)
        .groupBy("outcome")
        .agg(F.count("*").alias("replies"))
    )


def whole_journey_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign the journeys outside the training set to batches without splitting any.

    A scorer credits a full order to each fragment of a split journey, so batches may exceed ``batch_size`` instead.
    """
    inputs = Inputs(spark, data_dir)
    lengths = compute_journey_lengths(
        inputs.sessions, exclude_training(inputs.conversions, inputs.training)
    )
    return batch_whole_journeys(lengths, batch_size)


def split_journeys(
    spark: SparkSession, data_dir: str, *, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """List the journeys that fixed-size batching would split, to measure how batch size affects accuracy.

    A scorer credits a full order to each fragment, so the report would overstate revenue by ``excess_revenue``.
    """
    batched = whole_journey_batches(spark, data_dir, batch_size=batch_size)
    batch_count = (
        batch_id_for_row(F.col("first_row") + F.col("journey_rows") - 1, batch_size)
        - F.col("batch_id")
        + 1
    )
    revenue = Inputs(spark, data_dir).conversions.select(
        F.col("conv_id").alias("conversion_id"), "revenue"
    )
    return (
        batched.filter(batch_count > 1)
        .join(revenue, "conversion_id")
        .select(
            "conversion_id",
            "journey_rows",
            F.col("batch_id").alias("first_batch_id"),
            batch_count.alias("pieces"),
            ((batch_count - 1) * F.col("revenue")).alias("excess_revenue"),
        )
    )


def screen_replies(replies: DataFrame, output_dir: str) -> DataFrame:
    """Parse the responses once, quarantine the invalid items, and return all rows from ``explode_responses``."""
    items = materialize(explode_responses(replies))
    quarantine = Table(replies.sparkSession, output_dir, QUARANTINE)
    failed_count = (
        quarantine.replace(select_rejected_items(items))
        .filter(F.col("entry_number") == 0)
        .count()
    )
    log.info(
        "%d replies failed and %d entries were skipped",
        failed_count,
        quarantine.current().row_count - failed_count,
    )
    return items


def classify_scoring_responses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify each response by outcome, and publish the failed responses with their bodies to a separate table."""
    parsed = parse_responses(Inputs(spark, data_dir).replies)
    is_accepted = F.col("outcome") == "ok"
    summary_columns = {
        "entries": F.when(is_accepted, F.size("entries")).otherwise(0).cast("long"),
        "body": F.when(~is_accepted, F.col("body")),
    }
    classified = materialize(parsed.withColumns(summary_columns).distinct())
    failed = classified.filter(~is_accepted).select(*FAILED_REPLIES.columns)
    Table(spark, output_dir or new_scratch_path(spark), FAILED_REPLIES).replace(failed)
    return classified.select(
        "response_id", "batch_id", "status_code", "outcome", "entries"
    )


def flatten_scoring_responses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten accepted responses into one credit row per entry, keeping the history of rescored keys."""
    items = screen_replies(
        Inputs(spark, data_dir).replies, output_dir or new_scratch_path(spark)
    )
    return select_valid_entries(items).distinct()


def batches_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches with no successful response. A resumed run only needs to send these."""
    return find_failed_batches(Inputs(spark, data_dir).replies)


def attribution_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scorer's responses into the attribution table, keyed by conversion and session.

    A missing table is initialized from the input attribution, if any. After that, only changes are written.
    Returns the merged rows with their ``origin``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    table = Table(spark, output_dir, ATTRIBUTION)
    with scratch_scope(spark):
        _, items = run_concurrently(
            spark,
            partial(table.create_if_absent, inputs.find(ATTRIBUTION)),
            partial(screen_replies, inputs.replies, output_dir),
        )
        return upsert(table, get_latest_entries(items))
