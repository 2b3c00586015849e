-- Each channel's spend and credited revenue, beside what the published report shows of it.
--   :min_revenue   credit counts only for orders with at least this revenue; null for all orders
--   :skip_channel  a channel to leave out; null for none
WITH earned AS (
    SELECT session_id, sum(ihc * revenue) AS ihc_revenue
    FROM attribution_customer_journey JOIN conversions USING (conv_id)
    WHERE :min_revenue IS NULL OR revenue >= :min_revenue
    GROUP BY session_id
),
actual AS (
    SELECT channel_name, count(*) AS sessions, sum(cost) AS cost, sum(ihc_revenue) AS ihc_revenue
    FROM session_sources LEFT JOIN session_costs USING (session_id) LEFT JOIN earned USING (session_id)
    WHERE channel_name IS DISTINCT FROM :skip_channel
    GROUP BY channel_name
),
reported AS (
    SELECT channel_name, count(*) AS days, sum(ihc_revenue) AS revenue
    FROM channel_reporting
    GROUP BY channel_name
)
SELECT channel_name, sessions, coalesce(cost, 0) AS cost, coalesce(ihc_revenue, 0) AS ihc_revenue,
       coalesce(reported.days, 0) AS reported_days, coalesce(reported.revenue, 0) AS reported_revenue
FROM actual LEFT JOIN reported USING (channel_name)
