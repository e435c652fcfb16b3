-- Promotions announced by daily runs, and whether the newest version still records the final application.
WITH versions AS (
    SELECT *, UPPER(TRIM(promo_id)) AS promo_key, CAST(load_dt_tm AS DATE) AS day,
           COALESCE(bl_cyc_cnt_nbr > 0 AND adj_cnt_nbr = bl_cyc_cnt_nbr AND UPPER(TRIM(promo_sts_cd)) = 'F'
                    AND crdt_start_seq_nbr = 1 AND COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y', FALSE) AS holds
    FROM promo_transaction
),
newest AS (
    SELECT srv_accs_id, promo_key, promo_seq_nbr, holds FROM versions
    QUALIFY ROW_NUMBER() OVER (PARTITION BY srv_accs_id, promo_key, promo_seq_nbr
        ORDER BY updt_dt_tm DESC NULLS FIRST, load_dt_tm DESC NULLS FIRST, trans_tstz DESC NULLS FIRST,
                 promo_amt DESC NULLS LAST, acct_id DESC NULLS LAST, holds DESC) = 1
),
daily AS (
    SELECT * FROM versions
    WHERE holds AND day IS NOT NULL AND promo_key NOT IN ('', 'NULL')
      AND promo_key IN (SELECT UPPER(TRIM(cpc_promo_id)) FROM promo_credit_rule
                        WHERE promo_trade_req_ind = 'Y' AND promo_sub_type_cd = 'T' AND cpc_promo_id IS NOT NULL)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY day, srv_accs_id, promo_key, promo_seq_nbr
        ORDER BY updt_dt_tm DESC NULLS FIRST, load_dt_tm DESC NULLS FIRST, trans_tstz DESC NULLS FIRST,
                 promo_amt DESC NULLS LAST, acct_id DESC NULLS LAST) = 1
),
told AS (
    SELECT DISTINCT d.srv_accs_id, d.promo_key, d.promo_seq_nbr, a.acct_nbr, d.day, d.promo_amt
    FROM daily d
    JOIN subscription s ON s.srv_accs_id = d.srv_accs_id AND s.acct_id = d.acct_id AND s.bill_sys_geo_id = 2
    JOIN billing_account a ON a.acct_id = s.acct_id AND a.bill_sys_geo_id = 2
    JOIN bill_cycle c ON c.bl_cyc_id = s.bl_cyc_id AND c.bill_mkt_geo_id = a.bill_mkt_geo_id
    JOIN bill_statement b ON b.acct_id = a.acct_id AND b.bill_sys_geo_id = 2 AND b.curr_blng_ind = 'Y'
    WHERE TRY_CAST(NULLIF(TRIM(s.curr_fan_id), '') AS DECIMAL(38,0)) IN (SELECT fan_id FROM {{small_business_segment}})
)
SELECT t.srv_accs_id, t.promo_key, t.promo_seq_nbr, MAX(t.acct_nbr), MIN(t.day), MAX(t.day), COUNT(DISTINCT t.day),
       ARRAY_AGG(t.promo_amt ORDER BY t.day)[1], ARRAY_AGG(t.promo_amt ORDER BY t.day DESC)[1], NOT BOOL_OR(n.holds)
FROM told t JOIN newest n ON n.srv_accs_id = t.srv_accs_id AND n.promo_key = t.promo_key
                         AND n.promo_seq_nbr IS NOT DISTINCT FROM t.promo_seq_nbr
GROUP BY t.srv_accs_id, t.promo_key, t.promo_seq_nbr
