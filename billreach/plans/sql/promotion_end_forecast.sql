-- Running trade-in credits per account and the month of their last credit, from the newest version of each.
WITH versions AS (
    SELECT srv_accs_id, acct_id, UPPER(TRIM(promo_id)) AS promo_key, promo_seq_nbr, promo_amt, updt_dt_tm, load_dt_tm, trans_tstz,
           COALESCE(bl_cyc_cnt_nbr > 0 AND adj_cnt_nbr < bl_cyc_cnt_nbr AND crdt_start_seq_nbr = 1
                    AND COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y', FALSE) AS running,
           12 * YEAR(nxt_crdt_dt) + MONTH(nxt_crdt_dt) - 1 + bl_cyc_cnt_nbr - adj_cnt_nbr - 1 AS months
    FROM promo_transaction
    WHERE UPPER(TRIM(promo_id)) IN (SELECT UPPER(TRIM(cpc_promo_id)) FROM promo_credit_rule
                                    WHERE promo_trade_req_ind = 'Y' AND promo_sub_type_cd = 'T' AND cpc_promo_id IS NOT NULL)
      AND TRIM(promo_id) <> '' AND LOWER(TRIM(promo_id)) <> 'null'),
newest AS (
    SELECT *, CASE WHEN months < 12 * 9999 THEN MAKE_DATE(months // 12, months % 12 + 1, 1) END AS last_credit_month
    FROM versions
    QUALIFY ROW_NUMBER() OVER (PARTITION BY srv_accs_id, promo_key, promo_seq_nbr
        ORDER BY updt_dt_tm DESC NULLS FIRST, load_dt_tm DESC NULLS FIRST, trans_tstz DESC NULLS FIRST, running DESC,
                 last_credit_month DESC NULLS LAST, promo_amt DESC NULLS LAST, acct_id DESC NULLS LAST) = 1)
SELECT a.acct_nbr AS ban, n.last_credit_month, COUNT(*) AS promo_count,
       CAST(-SUM(COALESCE(n.promo_amt, 0)) AS DECIMAL(38,2)) AS bill_increase
FROM newest n
JOIN subscription s ON s.srv_accs_id = n.srv_accs_id AND s.acct_id = n.acct_id AND s.bill_sys_geo_id = 2
JOIN billing_account a ON a.acct_id = n.acct_id AND a.bill_sys_geo_id = 2
WHERE n.running AND s.srv_accs_id IN (SELECT srv_accs_id FROM ({{segment_semi_join}}))
GROUP BY ALL
