-- Per transaction id: distinct attempts and DONE, DEAD_LETTER (opt-out or five attempts) or RETRY.
WITH attempts AS (
    SELECT DISTINCT event_id, transaction_id, status, reason_code FROM contact_history
    WHERE transaction_id IS NOT NULL AND status IN ('FAILED', 'CONTACTED')
)
SELECT transaction_id, COUNT(*) AS attempts,
       CASE WHEN bool_or(status = 'CONTACTED') THEN 'DONE'
            WHEN bool_or(status = 'FAILED' AND COALESCE(reason_code = 'OPT_OUT', FALSE)) OR COUNT(*) >= 5
                THEN 'DEAD_LETTER'
            ELSE 'RETRY' END AS disposition
FROM attempts GROUP BY transaction_id
