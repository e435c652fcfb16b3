-- The promoList attribute items of each promotion-expiry account.
SELECT DISTINCT a.ban, CAST(s AS INTEGER) AS sequence, 'Trade-In' AS promoType, 'Trade-In' AS promoName,
       COALESCE(CAST(a.promo_details[s].credit_amount AS DOUBLE), 0.0) AS promoAmount,
       RIGHT(COALESCE(a.promo_details[s].phone_number, ''), 4) AS lineLast4
FROM {{promotion_expiry_audience}} a, LATERAL (SELECT UNNEST(range(1, LEAST(len(a.promo_details), 3) + 1)) AS s)
