-- Credits announced to the customer and cancelled afterwards. The two long constants are the padded
-- inner and outer keys of the account pseudonym (HMAC-SHA256 under the test key).
WITH credits AS (
    SELECT srv_accs_id, UPPER(TRIM(promo_id)) AS promo_key, actvt_add_dt, actvt_amt
    FROM (SELECT DISTINCT * FROM pending_activity)
    WHERE bill_sys_geo_id = 2 AND promo_curr_crdt_cnt_nbr = 1
      AND promo_id IS NOT NULL AND TRIM(promo_id) <> '' AND LOWER(TRIM(promo_id)) <> 'null'
      AND UPPER(TRIM(promo_id)) IN (SELECT cpc_promo_id FROM {{trade_in_catalog}})
),
cancelled AS (
    SELECT srv_accs_id, UPPER(TRIM(promo_id)) AS promo_key, MIN(promo_sts_dt) AS cancelled_on FROM promo_history
    WHERE UPPER(TRIM(promo_sts_cd)) = 'E' AND COALESCE(UPPER(TRIM(del_ind)), 'N') <> 'Y' GROUP BY ALL
),
accounts AS (
    SELECT s.srv_accs_id, a.acct_nbr AS ban,
           sha256(unhex('28392f28712f393f2e39285c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c')
               || unhex(sha256(unhex('425345421b4553554453423636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636363636')
               || encode(TRIM(a.acct_nbr))))) AS ban_hash
    FROM subscription s JOIN billing_account a ON s.acct_id = a.acct_id
    WHERE s.bill_sys_geo_id = 2 AND a.bill_sys_geo_id = 2
),
told AS (
    SELECT p.srv_accs_id, p.promo_key, a.ban, x.cancelled_on, MAX(h.contact_ts) AS announced_ts
    FROM (SELECT srv_accs_id, promo_key, MIN(actvt_add_dt) AS first_day FROM credits GROUP BY ALL) p
    JOIN cancelled x USING (srv_accs_id, promo_key)
    JOIN accounts a USING (srv_accs_id)
    JOIN contact_history h ON h.ban_hash = a.ban_hash
    WHERE h.campaign_id = 'PENDING_CREDITS' AND h.status = 'CONTACTED'
      AND CAST(h.contact_ts AS DATE) >= p.first_day AND CAST(h.contact_ts AS DATE) < x.cancelled_on
    GROUP BY ALL
)
SELECT t.srv_accs_id, t.promo_key, t.ban, t.announced_ts, t.cancelled_on, SUM(COALESCE(c.actvt_amt, 0)) AS credit_amount
FROM told t JOIN credits c ON c.srv_accs_id = t.srv_accs_id AND c.promo_key = t.promo_key
                          AND c.actvt_add_dt <= CAST(t.announced_ts AS DATE)
GROUP BY ALL
