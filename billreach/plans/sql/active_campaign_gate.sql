-- History rows as work of the billing-change domain, kept for its active campaigns (30-day window).
SELECT event_id, campaign_id, 30 AS suppression_window_days FROM contact_history
WHERE campaign_id IN ('PENDING_CREDITS', 'PROMOTION_EXPIRY')
