"""Parameterised extract SQL over the source tables.

The extract text names the source tables as views and takes its day and
region as named parameters, so one text serves every run. Spark binds the
parameters as typed literals, and the plan gets the same pushdown and
pruning as the DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from billreach.sources.tables import Sources

# Pending-credits extract in Spark SQL: the day's first trade-in credits of
# small-business lines, with account, cycle and contact, one row per credit.
PENDING_CREDITS_EXTRACT = """
WITH trade_in AS (
    SELECT DISTINCT UPPER(TRIM(cpc_promo_id)) AS cpc_promo_id
    FROM promo_credit_rule
    WHERE promo_trade_req_ind = 'Y' AND promo_sub_type_cd = 'T' AND cpc_promo_id IS NOT NULL
),
segment AS (
    SELECT DISTINCT CAST(fan_id AS DECIMAL(38,0)) AS fan_id FROM org_hierarchy
    WHERE fincl_lblty_cd = 'CRU' AND rpt_acct_nbr IS NOT NULL AND fan_nm IS NOT NULL
      AND (ent_type_cd = 'SBA' OR mblty_sgmnt_rlp_alt_desc = 'MID-MARKET SMALL')
),
pending AS (
    SELECT p.*, UPPER(TRIM(p.promo_id)) AS promo_key
    FROM pending_activity p
    WHERE p.bill_sys_geo_id = :region AND p.actvt_add_dt = :extract_day AND p.promo_curr_crdt_cnt_nbr = 1
      AND p.promo_id IS NOT NULL AND TRIM(p.promo_id) <> '' AND LOWER(TRIM(p.promo_id)) <> 'null'
)
SELECT a.acct_nbr AS ban, s.acct_id, p.srv_accs_id, s.curr_srv_accs_nbr AS phone_number, s.curr_fan_id,
       p.promo_id, p.actvt_amt AS credit_amount, p.actvt_eff_dt AS effective_date,
       p.actvt_add_dt AS added_date, s.bl_cyc_id AS bill_cycle_id, c.bl_cyc_clos_day AS bill_close_day
FROM pending p
LEFT SEMI JOIN trade_in t ON p.promo_key = t.cpc_promo_id
JOIN subscription s ON p.srv_accs_id = s.srv_accs_id AND p.bill_sys_geo_id = s.bill_sys_geo_id
JOIN billing_account a ON s.acct_id = a.acct_id AND s.bill_sys_geo_id = a.bill_sys_geo_id
JOIN bill_cycle c ON s.bl_cyc_id = c.bl_cyc_id AND a.bill_mkt_geo_id = c.bill_mkt_geo_id
LEFT SEMI JOIN segment g ON TRY_CAST(NULLIF(TRIM(s.curr_fan_id), '') AS DECIMAL(38,0)) = g.fan_id
WHERE NOT EXISTS (
    SELECT 1 FROM promo_history h
    WHERE h.srv_accs_id = p.srv_accs_id AND UPPER(TRIM(h.promo_id)) = p.promo_key
      AND UPPER(TRIM(h.promo_sts_cd)) = 'E' AND COALESCE(UPPER(TRIM(h.del_ind)), 'N') <> 'Y')
"""


def run_extract(src: Sources, sql_text: str, params: dict) -> DataFrame:
    """Run a parameterised query text against the conformed source tables."""
    src.register_views()
    return src.spark.sql(sql_text, args=params)
