-- Pending activity rows with a usable promotion id, with the match key.
SELECT srv_accs_id, promo_id, actvt_add_dt, actvt_amt, UPPER(TRIM(promo_id)) AS promo_key
FROM pending_activity
WHERE promo_id IS NOT NULL AND TRIM(promo_id) <> '' AND LOWER(TRIM(promo_id)) <> 'null'
