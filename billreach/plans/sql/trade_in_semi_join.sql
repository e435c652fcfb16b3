-- Pending activity whose normalised promotion id is a trade-in id.
SELECT srv_accs_id, promo_id, UPPER(TRIM(promo_id)) AS promo_key FROM pending_activity
WHERE UPPER(TRIM(promo_id)) IN (SELECT UPPER(TRIM(cpc_promo_id)) FROM promo_credit_rule
                                WHERE promo_trade_req_ind = 'Y' AND promo_sub_type_cd = 'T'
                                  AND cpc_promo_id IS NOT NULL)
