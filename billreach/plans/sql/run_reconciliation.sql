-- Per run and campaign: accounts by the status of their latest event, and the run status.
WITH last AS (
    SELECT split_part(transaction_id, ':', 1) AS run_id, campaign_id, ban_hash, status FROM contact_history
    WHERE transaction_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY split_part(transaction_id, ':', 1), campaign_id, ban_hash
                               ORDER BY contact_ts DESC, event_id DESC) = 1
)
SELECT run_id, campaign_id, COUNT(*) AS input_count,
       COUNT(*) FILTER (WHERE status = 'CONTACTED') AS eligible_count,
       COUNT(*) FILTER (WHERE status = 'EXCLUDED') AS excluded_count,
       COUNT(*) FILTER (WHERE status = 'SUPPRESSED') AS suppressed_count,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS error_count,
       CASE WHEN COUNT(*) FILTER (WHERE status = 'FAILED') = 0 THEN 'COMPLETED' ELSE 'FAILED' END AS status
FROM last GROUP BY run_id, campaign_id
