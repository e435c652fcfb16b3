-- The credits attribute items of each pending account as of 2026-09-16.
SELECT a.ban, CAST(s AS INTEGER) AS sequence, 'Trade In' AS creditType, 'Trade In' AS creditName,
       COALESCE(CAST(a.credit_details[s].credit_amount AS DOUBLE), 0.0) AS creditAmount,
       RIGHT(COALESCE(a.credit_details[s].phone_number, ''), 4) AS lineLast4,
       CASE WHEN a.bill_close_day <> 0 AND a.bill_close_day >= 16 THEN '09-2026' ELSE '10-2026' END AS postingDate
FROM {{pending_credits_audience}} a, LATERAL (SELECT UNNEST(range(1, LEAST(len(a.credit_details), 3) + 1)) AS s)
