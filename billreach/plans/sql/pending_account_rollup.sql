-- The per-BAN pending-credit rollup: the audience's rows in any order.
SELECT * FROM {{pending_credits_audience}} a
