-- Promotion history rows that are not soft-deleted (a null flag counts as N).
SELECT srv_accs_id, promo_id, promo_sts_cd, promo_sts_dt, del_ind FROM promo_history
WHERE COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y'
