-- Distinct accounts and events CONTACTED per campaign, channel and UTC contact day.
SELECT campaign_id, channel_type, CAST(timezone('UTC', contact_ts) AS DATE) AS contact_day,
       COUNT(DISTINCT ban_hash) AS accounts, COUNT(DISTINCT event_id) AS events
FROM contact_history WHERE status = 'CONTACTED'
GROUP BY campaign_id, channel_type, CAST(timezone('UTC', contact_ts) AS DATE)
