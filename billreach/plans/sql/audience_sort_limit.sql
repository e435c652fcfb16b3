-- The first 25 pending accounts in BAN order.
SELECT ban, acct_id, current_credit_count FROM {{pending_credits_audience}} a ORDER BY ban LIMIT 25
