-- First three credit items of each pending account by position, numbered from 1.
SELECT a.ban, CAST(s AS INTEGER) AS sequence, a.credit_details[s].promo_id AS promo_id,
       a.credit_details[s].phone_number AS phone_number, a.credit_details[s].credit_amount AS credit_amount
FROM {{pending_credits_audience}} a, LATERAL (SELECT UNNEST(range(1, LEAST(len(a.credit_details), 3) + 1)) AS s)
