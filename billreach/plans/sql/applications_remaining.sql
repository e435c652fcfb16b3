-- Remaining applications of each latest completed version for 2026-09-15.
SELECT srv_accs_id, UPPER(TRIM(promo_id)) AS promo_key, promo_seq_nbr,
       CAST(bl_cyc_cnt_nbr - adj_cnt_nbr AS INTEGER) AS applications_remaining
FROM promo_transaction
WHERE load_dt_tm >= TIMESTAMP '2026-09-15 00:00:00' AND load_dt_tm < TIMESTAMP '2026-09-16 00:00:00'
  AND promo_id IS NOT NULL AND TRIM(promo_id) <> '' AND LOWER(TRIM(promo_id)) <> 'null'
  AND adj_cnt_nbr IS NOT NULL AND bl_cyc_cnt_nbr IS NOT NULL AND bl_cyc_cnt_nbr > 0
  AND adj_cnt_nbr = bl_cyc_cnt_nbr AND UPPER(TRIM(promo_sts_cd)) = 'F' AND crdt_start_seq_nbr = 1
  AND COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y'
  AND UPPER(TRIM(promo_id)) IN (SELECT UPPER(TRIM(cpc_promo_id)) FROM promo_credit_rule
                                WHERE promo_trade_req_ind = 'Y' AND promo_sub_type_cd = 'T'
                                  AND cpc_promo_id IS NOT NULL)
QUALIFY ROW_NUMBER() OVER (PARTITION BY srv_accs_id, UPPER(TRIM(promo_id)), promo_seq_nbr
    ORDER BY updt_dt_tm DESC NULLS FIRST, load_dt_tm DESC NULLS FIRST, trans_tstz DESC NULLS FIRST,
             promo_amt DESC NULLS LAST, acct_id DESC NULLS LAST) = 1
