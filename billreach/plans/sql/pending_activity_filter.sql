-- First-credit activity of region 2 added on 2026-09-15 with a usable promotion id.
SELECT srv_accs_id, bill_sys_geo_id, actvt_seq_nbr, actvt_amt, actvt_eff_dt, actvt_add_dt, promo_id,
       UPPER(TRIM(promo_id)) AS promo_key
FROM pending_activity
WHERE bill_sys_geo_id = 2 AND actvt_add_dt = DATE '2026-09-15' AND promo_curr_crdt_cnt_nbr = 1
  AND promo_id IS NOT NULL AND TRIM(promo_id) <> '' AND LOWER(TRIM(promo_id)) <> 'null'
