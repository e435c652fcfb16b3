-- Pending-credits contacts made within 30 days of another run's contact with the same account.
WITH contacts AS (
    SELECT DISTINCT *, COALESCE(SPLIT_PART(transaction_id, ':', 1), ':' || event_id) AS run FROM contact_history
    WHERE campaign_id = 'PENDING_CREDITS' AND status = 'CONTACTED'
)
SELECT e.event_id, e.ban_hash, e.channel_type, e.contact_ts, p.event_id, p.contact_ts
FROM contacts e JOIN contacts p ON p.ban_hash = e.ban_hash AND p.run <> e.run AND p.contact_ts < e.contact_ts
                               AND p.contact_ts >= e.contact_ts - INTERVAL 720 HOUR
QUALIFY ROW_NUMBER() OVER (PARTITION BY e.event_id ORDER BY p.contact_ts DESC, p.event_id DESC) = 1
