"""Parse logged responses from an external scoring service.

A response is valid if its status is 200 and its body is a single complete JSON object whose ``value`` is an array.
A failed response neither adds nor removes credit. Responses are deduplicated after parsing to avoid
shuffling their bodies by id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.frames import estimate_size_bytes
from touchledger.operators.merge import get_latest_per_key, missing_values_reason
from touchledger.session import get_parallelism
from touchledger.sources.schemas import ATTRIBUTION, TableSpec

# Outcomes for the scoring service's non-200 status codes.
FAILURE_OUTCOMES = {
    206: "partial",
    400: "invalid_input",
    406: "parse_error",
    500: "no_value",
}
ENTRY_VERSION_COLUMNS = ("response_id", "entry_number")

QUARANTINE = TableSpec(
    "scoring_responses_quarantine",
    {
        "response_id": "BIGINT",
        "entry_number": "INT",
        "batch_id": "BIGINT",
        "reason": "STRING",
        "content": "STRING",
    },
    key=ENTRY_VERSION_COLUMNS,
    nullable=("content",),
)

# Parse entries as strings first, so a type mismatch invalidates only that entry.
_BODY_SCHEMA = "ARRAY<STRUCT<value: ARRAY<STRING>, end_of_body: STRING>>"
_ENTRY_SCHEMA = "conversion_id STRING, session_id STRING, ihc DOUBLE"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Once parsed as STRING, a JSON string starting with a bracket is indistinguishable from an object or array. The few
# bodies that may contain one are parsed again with all string values blanked out.
_AMBIGUOUS_JSON_PATTERN = r'"\s*[{\[\\]'
_KEY_OR_STRING_VALUE_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*:)|(")(?:[^"\\]++|\\.)*+"'
_REPARTITION_THRESHOLD_BYTES = 32 * 2**20


def _repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition small or streaming inputs: bodies compress well, so even a single split can be slow to parse."""
    num_partitions = get_parallelism(responses.sparkSession)
    if (
        not responses.isStreaming
        and estimate_size_bytes(responses)
        > num_partitions * _REPARTITION_THRESHOLD_BYTES
    ):
        return responses
    return responses.repartition(num_partitions)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, when it is ``ok``, its ``entries`` as JSON strings."""
    # Spark stops parsing after the first JSON value. A sentinel appended to the body is parsed as the second
    # element only if the body is exactly one value with no trailing content.
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"end_of_body":"'), sentinel, F.lit('"}]')
    )
    is_success = F.col("status_code") == 200
    parts = F.when(
        is_success, F.from_json(wrapped_body, _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed = _repartition_for_parsing(responses).withColumn("parts", parts)
    is_complete = (F.size("parts") == 2) & (
        F.get("parts", 1)["end_of_body"] == sentinel
    )
    with_entries = parsed.withColumn(
        "entries", F.when(is_complete, F.get("parts", 0)["value"])
    ).drop("parts")

    outcome = F.when(F.isnotnull("entries"), "ok").when(is_success, "malformed")
    for status_code, name in FAILURE_OUTCOMES.items():
        outcome = outcome.when(F.col("status_code") == status_code, name)
    return with_entries.withColumn("outcome", outcome.otherwise("unexpected"))


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per entry of a valid response (numbered from 1) and one per failed response (numbered 0).

    ``reason`` is null for a valid entry. Otherwise it describes the error, and ``content`` holds the raw entry or
    body. Duplicate responses produce duplicate rows.
    """
    blanked_body = F.regexp_replace("body", _KEY_OR_STRING_VALUE_PATTERN, "$1$2$2")
    json_structure = F.when(F.col("body").rlike(_AMBIGUOUS_JSON_PATTERN), blanked_body)
    exploded = (
        parse_responses(responses)
        .withColumn("outline", json_structure)
        .select(
            "response_id",
            "batch_id",
            "outcome",
            "outline",
            F.when(F.isnull("entries"), F.col("body")).alias("failed_body"),
            F.posexplode_outer("entries").alias("index", "text"),
        )
    )
    is_failed = F.col("outcome") != "ok"
    items = exploded.filter(is_failed | F.isnotnull("index"))
    # Use a generator so the optimizer does not duplicate from_json in every downstream filter on its fields.
    parsed = items.select(
        "*", F.inline(F.array(F.from_json("text", _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)))
    )
    parsed = parsed.withColumns(
        {name: _scalar_or_null(name) for name in ("conversion_id", "session_id")}
    )
    reason = F.when(is_failed, F.col("outcome")).otherwise(
        missing_values_reason(["conversion_id", "session_id", "ihc"])
    )
    return parsed.select(
        "response_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("entry_number"),
        "batch_id",
        F.col("conversion_id").alias("conv_id"),
        "session_id",
        "ihc",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce("failed_body", "text")).alias("content"),
    )


def _scalar_or_null(name: str) -> Column:
    """Return the id field, or null if it is an object or array or its entry is itself a JSON string."""
    path = F.format_string(f"$.value[%d].{name}", "index")
    value = F.when(F.isnull("outline"), F.col(name)).otherwise(
        F.call_function("get_json_object", "outline", path)
    )
    return F.when(~value.startswith("{") & ~value.startswith("["), F.col(name))


def select_valid_entries(items: DataFrame) -> DataFrame:
    return items.filter(F.isnull("reason")).drop("reason", "content")


def select_rejected_items(items: DataFrame) -> DataFrame:
    """Return deduplicated quarantine rows for failed responses and invalid entries."""
    return items.filter(F.isnotnull("reason")).select(*QUARANTINE.columns).distinct()


def get_latest_entries(items: DataFrame) -> DataFrame:
    """Return the latest valid entry per conversion and session, by response id and then entry number."""
    return get_latest_per_key(
        select_valid_entries(items).drop("batch_id"),
        ATTRIBUTION.key,
        ENTRY_VERSION_COLUMNS,
    )


def find_failed_batches(responses: DataFrame) -> DataFrame:
    """Return batches with no valid response, with their attempt count and last response id and status code."""
    attempts = (
        parse_responses(responses)
        .select("batch_id", "response_id", "status_code", "outcome")
        .distinct()
    )
    batches = attempts.groupBy("batch_id").agg(
        F.count("*").alias("attempts"),
        F.max("response_id").alias("last_response_id"),
        F.max_by("status_code", "response_id").alias("last_status_code"),
        F.bool_or(F.col("outcome") == "ok").alias("answered"),
    )
    return batches.filter(~F.col("answered")).drop("answered")
