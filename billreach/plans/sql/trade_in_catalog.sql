-- Distinct normalised external ids of trade-in promotion rules.
SELECT DISTINCT UPPER(TRIM(cpc_promo_id)) AS cpc_promo_id FROM promo_credit_rule
WHERE promo_trade_req_ind = 'Y' AND promo_sub_type_cd = 'T' AND cpc_promo_id IS NOT NULL
