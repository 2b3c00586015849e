"""DuckDB SQL equivalents of the training set jobs."""

from touchledger.plans.common_sql import IN_TRAINING, PHASE_WEIGHTS, journeys

FIT_PHASE_WEIGHTS_SQL = (
    f"SELECT 'test_attribution' AS conv_type_id, * FROM {PHASE_WEIGHTS}"
)

TRAINING_HOLDOUT_BALANCE_SQL = f"""
WITH trained AS (
    SELECT channel_label, count(DISTINCT (conversion_id, session_id)) AS n FROM training_data
    WHERE conversion_id IS NOT NULL AND session_id IS NOT NULL AND channel_label IS NOT NULL GROUP BY channel_label),
scored AS (SELECT channel_name AS channel_label, count(*) AS n FROM {journeys(f"NOT {IN_TRAINING}")} GROUP BY 1)
SELECT channel_label, coalesce(trained.n, 0) AS training_rows, coalesce(scored.n, 0) AS scored_rows,
       coalesce(trained.n / sum(trained.n) OVER (), 0) AS training_share,
       coalesce(scored.n / sum(scored.n) OVER (), 0) AS scored_share,
       training_share / nullif(scored_share, 0) AS share_ratio
FROM trained FULL JOIN scored USING (channel_label)"""
