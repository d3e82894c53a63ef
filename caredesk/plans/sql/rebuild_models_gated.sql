WITH built(layer, table_name, row_count, failed) AS (
    SELECT 'curated', 'agents', count(*), false FROM agents_raw
    UNION ALL
    SELECT 'curated', 'customers', count(*), count(*) FILTER (unreadable) > 0 FROM judged_customers
    UNION ALL
    SELECT 'curated', 'call_center_logs', count(*), count(*) FILTER (unreadable) > 0
    FROM judged_calls
    UNION ALL SELECT 'curated', 'social_media', count(*), false FROM social_media_raw
    UNION ALL SELECT 'curated', 'website_complaint_forms', count(*), false FROM web_forms_raw
    UNION ALL SELECT 'gold', 'dim_agents', count(*), false FROM dim_agents
    UNION ALL SELECT 'gold', 'dim_customers', count(*), false FROM dim_customers
    UNION ALL SELECT 'gold', 'fct_all_complaints', count(*), false FROM fct_all_complaints
    UNION ALL SELECT 'gold', 'agg_daily_complaints', count(*), false FROM agg_daily_complaints
    UNION ALL SELECT 'gold', 'agg_agent_performance', count(*), false FROM agg_agent_performance
), failing AS (
    SELECT table_name, count(*) FILTER (NOT passed) AS checks
    FROM (FROM curated_quality_report UNION ALL FROM gold_quality_report)
    GROUP BY ALL
), gated AS (
    SELECT *,
           NOT bool_or(failed) OVER ()
           AND (layer = 'curated' OR sum(checks) FILTER (layer = 'curated') OVER () = 0) AS checked
    FROM built LEFT JOIN failing USING (table_name)
)
SELECT layer, table_name,
       if(failed, 'failed', if(layer = 'gold' AND NOT checked, 'skipped', 'built')) AS status,
       if(status = 'built', row_count, NULL) AS row_count,
       if(checked, coalesce(checks, 0), NULL) AS failed_checks
FROM gated
