"""Upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.frames import is_broadcastable
from touchledger.operators.skew import lookup
from touchledger.sources.schemas import TableSpec
from touchledger.sources.tables import Table

# A longer IN list would slow down query planning and match most pages anyway.
MAX_PUSHDOWN_VALUES = 2_000


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Tied rows must be exact duplicates.

    Rows are partially aggregated before the shuffle, so a heavily duplicated key does not cause skew.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version)).alias("winner")
    )
    return latest.select(*key, "winner.*").select(df.columns)


def _pack_non_key_columns(
    df: DataFrame, key: Sequence[str], struct_name: str
) -> DataFrame:
    return df.select(
        *key,
        F.struct(*(column for column in df.columns if column not in key)).alias(
            struct_name
        ),
    )


def join_old_and_new(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join on ``key``, packing the other columns into ``old`` and ``new`` structs (null if absent)."""
    return _pack_non_key_columns(old, key, "old").join(
        _pack_non_key_columns(new, key, "new"), list(key), "full"
    )


def build_pushdown_filter(existing: DataFrame, keys: DataFrame, column: str) -> Column:
    """Build a pushdown predicate for ``existing`` that keeps at least the rows whose ``column`` value is in ``keys``.

    If the table is clustered by the column, only the pages with these values are read. A join is still required, as
    the predicate keeps all rows when there are too many values or the table is small.
    """
    if is_broadcastable(existing):
        return F.lit(True)
    values = [
        value
        for (value,) in keys.select(column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        F.col(column).isin(values)
        if len(values) <= MAX_PUSHDOWN_VALUES
        else F.lit(True)
    )


def lookup_rows(table: Table, keys: DataFrame) -> DataFrame:
    """Return the table rows that match ``keys``, which holds either the table's full key or any single column.

    For a small set of keys, the table is not shuffled, and the scan is pruned if it is clustered by a lookup column.
    """
    unique_keys = keys.distinct()
    cluster_column = table.spec.clustered_by
    predicate = (
        build_pushdown_filter(table.read(), keys, cluster_column)
        if cluster_column in keys.columns
        else F.lit(True)
    )
    if other_keys := [name for name in table.spec.key if name not in keys.columns]:
        return table.read(
            lambda df: lookup(
                df.filter(predicate),
                unique_keys,
                *keys.columns,
                "left_semi",
                spread_by=other_keys[-1],
            )
        )
    return table.read(
        lambda df: df.filter(predicate).join(unique_keys, keys.columns, "left_semi")
    )


def compare_versions(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Apply ``join_old_and_new``, keeping ``new`` only where its version is higher or there is no existing row."""
    old, new = (
        F.struct(*(f"{side}.{name}" for name in version)) for side in ("old", "new")
    )
    return join_old_and_new(existing, incoming, key).withColumn(
        "new", F.when(new > old, F.col("new"))
    )


def select_updated_rows(compared: DataFrame) -> DataFrame:
    """Select the new rows from ``compare_versions`` output, each with the row it replaces as ``old``."""
    return compared.filter(F.isnotnull("new")).select("*", "new.*").drop("new")


def upsert(
    table: Table, updates: DataFrame, tracked_columns: Sequence[str] = ()
) -> DataFrame:
    """Insert or replace entire rows by key. Only ``updates`` are validated and written; the table is not scanned.

    Returns a lazy view of all merged rows, with ``origin`` set to inserted, replaced or kept. Each column in
    ``tracked_columns`` also appears as ``previous_<column>`` with its value before the merge.
    """
    existing, key = table.read(), list(table.spec.key)
    written = table.merge(updates.select(existing.columns))
    replaced = _pack_non_key_columns(
        existing.join(written, key, "left_semi"), key, "old"
    )
    changed = written.join(replaced, key, "left").select(
        *existing.columns,
        *(F.col("old")[name].alias(f"previous_{name}") for name in tracked_columns),
        F.when(F.isnull("old"), "inserted").otherwise("replaced").alias("origin"),
    )
    return changed.union(
        existing.join(written, key, "left_anti").select(
            *existing.columns, *tracked_columns, F.lit("kept")
        )
    )


def missing_values_reason(required_columns: Sequence[str]) -> Column:
    """A reason such as ``missing user_id, revenue`` for a row with nulls in required columns, else null."""
    missing_names = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in required_columns)
    )
    return F.when(missing_names != "", F.concat(F.lit("missing "), missing_names))


def get_latest_valid_deliveries(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop feed rows that are missing a required value, then return the latest delivery for each key."""
    valid_df = feed.dropna(subset=spec.required).select("feed_id", *spec.columns)
    return get_latest_per_key(valid_df, spec.key, ["feed_id"]).drop("feed_id")
