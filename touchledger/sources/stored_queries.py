"""Run caller-supplied SQL with named parameters against DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run a single SELECT that references ``tables`` by name and ``parameters`` through ``:name`` placeholders.

    Spark binds parameters after parsing, so they are never interpreted as SQL; ``None`` binds as null. No temporary
    views remain in the session.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    with_clause = f"WITH {ctes} " if tables else ""
    return spark.sql(
        f"{with_clause}SELECT * FROM (\n{escaped_query}\n)",
        args=dict(parameters),
        **tables,
    )
