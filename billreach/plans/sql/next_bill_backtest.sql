-- Estimated against actual next bill per load day and account.
WITH latest AS (
    SELECT *, CAST(load_dt_tm AS DATE) AS extract_day FROM promo_transaction
    WHERE promo_id IS NOT NULL AND TRIM(promo_id) <> '' AND LOWER(TRIM(promo_id)) <> 'null'
      AND bl_cyc_cnt_nbr > 0 AND adj_cnt_nbr = bl_cyc_cnt_nbr AND UPPER(TRIM(promo_sts_cd)) = 'F'
      AND crdt_start_seq_nbr = 1 AND COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y'
      AND UPPER(TRIM(promo_id)) IN (SELECT cpc_promo_id FROM {{trade_in_catalog}})
    QUALIFY ROW_NUMBER() OVER (PARTITION BY CAST(load_dt_tm AS DATE), srv_accs_id, UPPER(TRIM(promo_id)), promo_seq_nbr
        ORDER BY updt_dt_tm DESC NULLS FIRST, load_dt_tm DESC NULLS FIRST, trans_tstz DESC NULLS FIRST,
                 promo_amt DESC NULLS LAST, acct_id DESC NULLS LAST) = 1
),
ended AS (
    SELECT t.extract_day, t.acct_id, COUNT(*) AS promo_count, SUM(COALESCE(t.promo_amt, 0)) AS ending
    FROM latest t JOIN subscription s ON t.srv_accs_id = s.srv_accs_id AND t.acct_id = s.acct_id
    WHERE s.bill_sys_geo_id = 2 AND t.acct_id IN (SELECT acct_id FROM billing_account WHERE bill_sys_geo_id = 2)
      AND TRY_CAST(NULLIF(TRIM(s.curr_fan_id), '') AS DECIMAL(38,0)) IN (SELECT fan_id FROM {{small_business_segment}})
    GROUP BY ALL
),
bills AS (
    SELECT acct_id, bl_cyc_dt, MAX(COALESCE(tot_bal_due_amt, 0)) AS balance FROM bill_statement
    WHERE bill_sys_geo_id = 2 GROUP BY ALL
),
compared AS (
    SELECT e.*,
           (SELECT ARG_MAX(balance, bl_cyc_dt) FROM bills b WHERE b.acct_id = e.acct_id AND bl_cyc_dt <= e.extract_day) AS now,
           (SELECT ARG_MIN(balance, bl_cyc_dt) FROM bills b WHERE b.acct_id = e.acct_id AND bl_cyc_dt > e.extract_day) AS next
    FROM ended e
)
SELECT extract_day, acct_id, promo_count, now - ending, next, next - (now - ending) FROM compared
WHERE now IS NOT NULL AND next IS NOT NULL
