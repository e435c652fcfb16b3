-- Route of each history row's campaign: itself when registered, else unrouted.
SELECT event_id, campaign_id,
       CASE WHEN campaign_id IN ('PENDING_CREDITS', 'PROMOTION_EXPIRY') THEN campaign_id END AS route,
       NOT COALESCE(campaign_id IN ('PENDING_CREDITS', 'PROMOTION_EXPIRY'), FALSE) AS unrouted
FROM contact_history
