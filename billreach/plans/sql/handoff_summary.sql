-- Distinct history events per campaign, channel and status, for the gateway target.
SELECT 'GATEWAY' AS handoff_target, campaign_id, channel_type, status, COUNT(DISTINCT event_id) AS record_count
FROM contact_history GROUP BY campaign_id, channel_type, status
