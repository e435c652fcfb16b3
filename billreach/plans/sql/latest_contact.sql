-- Most recent CONTACTED event per campaign and account key; ties to the greatest event id.
SELECT campaign_id, ban_hash, event_id, contact_ts, reason_code, channel_type FROM contact_history
WHERE status = 'CONTACTED'
QUALIFY ROW_NUMBER() OVER (PARTITION BY campaign_id, ban_hash ORDER BY contact_ts DESC, event_id DESC) = 1
