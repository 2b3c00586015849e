"""Jobs that compare the stored attribution credit with the model and update it incrementally."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.frames import get_broadcast_threshold, union_all
from touchledger.functions.numeric import coalesce_zero
from touchledger.operators.journeys import conversions_with_journey
from touchledger.operators.merge import lookup_rows, get_latest_valid_deliveries
from touchledger.operators.phase_model import DEFAULT_RULE_SET, PhaseModel
from touchledger.operators.report import compute_credit_coverage
from touchledger.operators.sifting import (
    apply_bloom_filter,
    bloom_semi_join,
    bloom_anti_join,
)
from touchledger.operators.skew import lookup
from touchledger.operators.training import exclude_training
from touchledger.plans.audits import credit_sum_audit
from touchledger.plans.training import load_model
from touchledger.scratch import materialize, new_scratch_path, scratch_scope
from touchledger.session import run_concurrently
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    ATTRIBUTION,
    SESSION_FEED,
    SESSIONS,
)
from touchledger.sources.tables import MAX_PATCHES, Table

_CREDIT_KEY_BYTES = 24


def rescore_stale_journeys(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule_set: str = DEFAULT_RULE_SET,
) -> DataFrame:
    """Update the attribution table by scoring only the journeys that are new or whose sessions have changed.

    A conversion keeps its stored rows if they match its journey's sessions exactly. Other journeys are scored in
    full, and rows that belong to no journey outside the training set are deleted. Only the changes are written.
    Returns all rows with their ``origin``: kept, rescored or new.
    """
    inputs = Inputs(spark, data_dir)
    table = Table(spark, output_dir or new_scratch_path(spark), ATTRIBUTION)
    _, model = run_concurrently(
        spark,
        partial(table.create_if_absent, inputs.find(ATTRIBUTION)),
        partial(load_model, inputs, rule_set),
    )
    stored_credit_df = table.read()

    origins_df = materialize(_get_journey_origins(inputs, stored_credit_df))
    is_unchanged = F.col("origin") == "kept"
    stale_orders_df = inputs.conversions.join(
        origins_df.filter(~is_unchanged), "conv_id"
    )
    scored_df = materialize(model.score(inputs.sessions, stale_orders_df, "origin"))
    stale_credit_df = lookup(
        stored_credit_df,
        origins_df.filter(is_unchanged),
        "conv_id",
        "left_anti",
        spread_by="session_id",
    )
    table.patch(scored_df.drop("origin"), replacing=stale_credit_df)
    return lookup(
        stored_credit_df,
        origins_df.filter(is_unchanged),
        "conv_id",
        spread_by="session_id",
    ).unionByName(scored_df)


def _get_journey_origins(inputs: Inputs, stored_credit_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``origin`` (new, kept or rescored) for every journey outside the training set."""
    coverage_df = compute_credit_coverage(
        stored_credit_df,
        inputs.sessions,
        exclude_training(inputs.conversions, inputs.training),
    )
    is_exact_match = (F.col("stored_rows") == F.col("journey_length")) & (
        F.col("credited_rows") == F.col("journey_length")
    )
    origin = (
        F.when(F.col("stored_rows") == 0, "new")
        .when(is_exact_match, "kept")
        .otherwise("rescored")
    )
    return coverage_df.select("conv_id", origin.alias("origin"))


def rescore_after_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rule_set: str = DEFAULT_RULE_SET,
) -> DataFrame:
    """Update the attribution table by rescoring only the users affected by the session and conversion feeds.

    Unlike ``rescore_stale_journeys``, this also picks up a corrected channel or flag. A small change is written as a
    patch, and a large one as a new table version. Run it before the feeds are merged, while the tables still hold
    the previous ``user_id`` of each corrected row.
    """
    inputs = Inputs(spark, data_dir)
    table = Table(spark, output_dir or new_scratch_path(spark), ATTRIBUTION)
    with scratch_scope(spark):
        _, model, new_sessions_df, new_orders_df = run_concurrently(
            spark,
            partial(table.create_if_absent, inputs.find(ATTRIBUTION)),
            partial(load_model, inputs, rule_set),
            partial(
                materialize,
                get_latest_valid_deliveries(inputs.read(SESSION_FEED), SESSIONS),
            ),
            partial(
                materialize,
                get_latest_valid_deliveries(inputs.read(CONVERSION_FEED), CONVERSIONS),
            ),
        )
        write_credit = rescore_users(
            table, inputs, model, new_sessions_df, new_orders_df
        )
        write_credit()
    return table.read()


def rescore_users(
    credit: Table,
    inputs: Inputs,
    model: PhaseModel,
    new_sessions_df: DataFrame,
    new_orders_df: DataFrame,
    label: str | None = None,
    *,
    credit_is_current: bool = False,
) -> Callable[[], None]:
    """Rescore the users affected by sessions and orders that have not yet been merged into ``inputs``.

    Returns a callable that replaces their rows in ``credit``; any extra columns in that table come from the journeys.
    Set ``credit_is_current`` if the table already matches the output of ``model`` for ``inputs``. Journeys unaffected
    by the incoming rows would then score the same, so they are skipped.
    """
    session_cols = ["session_id", "user_id", "event_date", "event_time"]
    replaced_sessions_df = materialize(
        bloom_semi_join(inputs.sessions, new_sessions_df, "session_id").select(
            session_cols
        )
    )
    changed_sessions_df = replaced_sessions_df.union(
        new_sessions_df.select(session_cols)
    )
    if credit_is_current:
        affected_orders_df = conversions_with_journey(
            apply_bloom_filter(inputs.conversions, changed_sessions_df, "user_id"),
            changed_sessions_df,
        )
    else:
        affected_orders_df = _get_affected_user_orders(
            inputs.conversions, changed_sessions_df, new_orders_df
        )
    orders_df = materialize(
        affected_orders_df.join(new_orders_df, "conv_id", "left_anti").unionByName(
            new_orders_df
        )
    )

    merged_sessions_df = bloom_anti_join(
        inputs.sessions, replaced_sessions_df, "session_id"
    ).unionByName(new_sessions_df)
    sessions_df, orders_to_score_df, stale_credit_df = run_concurrently(
        inputs.spark,
        lambda: materialize(
            apply_bloom_filter(merged_sessions_df, orders_df, "user_id")
        ),
        lambda: materialize(exclude_training(orders_df, inputs.training)),
        partial(_get_rows_to_patch, credit, orders_df),
    )
    scored_df = model.score(
        sessions_df,
        orders_to_score_df,
        *(name for name in credit.spec.columns if name not in ATTRIBUTION.columns),
    )
    if stale_credit_df is None:
        unchanged_credit_df = bloom_anti_join(
            credit.read(), orders_df, "conv_id", spread_by="session_id"
        )
        return partial(
            credit.copy_from, scored_df.unionByName(unchanged_credit_df), label
        )
    return partial(credit.patch, scored_df, label, replacing=stale_credit_df)


def _get_affected_user_orders(
    stored_orders_df: DataFrame,
    changed_sessions_df: DataFrame,
    new_orders_df: DataFrame,
) -> DataFrame:
    """Return the stored orders of every user that an incoming session or order belongs to, or previously belonged to."""
    changed_dfs = [
        changed_sessions_df,
        bloom_semi_join(stored_orders_df, new_orders_df, "conv_id"),
        new_orders_df,
    ]
    user_ids_df = materialize(
        union_all(df.select("user_id") for df in changed_dfs).distinct()
    )
    return lookup(
        apply_bloom_filter(stored_orders_df, user_ids_df, "user_id"),
        user_ids_df,
        "user_id",
        "left_semi",
        spread_by="conv_id",
    )


def _get_rows_to_patch(credit: Table, orders: DataFrame) -> DataFrame | None:
    """Return the credit rows for ``orders``, or ``None`` if there are so many that a full rewrite is preferable.

    Once the keys deleted by patches exceed the broadcast threshold, every reader has to shuffle the whole table.
    """
    max_patch_rows = max(get_broadcast_threshold(credit.spark), 0) // (
        MAX_PATCHES * _CREDIT_KEY_BYTES
    )
    if orders.count() > max_patch_rows:
        return None
    stale_credit_df = lookup_rows(credit, orders.select("conv_id"))
    return stale_credit_df if stale_credit_df.count() <= max_patch_rows else None


def scorer_agreement(
    spark: SparkSession, data_dir: str, *, rule_set: str = DEFAULT_RULE_SET
) -> DataFrame:
    """Compare each channel's attributed orders under the stored credit and the three-phase model.

    Only orders outside the training set whose stored credit sums to 1 are compared, over their journeys' sessions.
    ``mean_gap`` is the mean absolute difference between a session's two credits, which totals can hide.
    """
    inputs = Inputs(spark, data_dir)
    passed_audit_df = credit_sum_audit(spark, data_dir).filter(F.col("status") == "ok")
    orders_df, model = run_concurrently(
        spark,
        partial(
            materialize,
            exclude_training(inputs.conversions, inputs.training).join(
                passed_audit_df, "conv_id", "left_semi"
            ),
        ),
        partial(load_model, inputs, rule_set),
    )
    scored_df = model.score(
        inputs.sessions, orders_df, "channel_name"
    ).withColumnRenamed("ihc", "model_ihc")
    return (
        scored_df.join(inputs.credit, list(ATTRIBUTION.key), "left")
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("touches"),
            F.sum(coalesce_zero("ihc")).alias("stored_orders"),
            F.sum("model_ihc").alias("model_orders"),
            F.avg(F.abs(F.col("model_ihc") - coalesce_zero("ihc"))).alias("mean_gap"),
        )
    )
