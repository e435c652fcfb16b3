-- Distinct FANs with a qualifying small-business organisation row (exact code comparisons).
SELECT DISTINCT fan_id FROM org_hierarchy
WHERE fincl_lblty_cd = 'CRU' AND rpt_acct_nbr IS NOT NULL AND fan_nm IS NOT NULL
  AND (ent_type_cd = 'SBA' OR mblty_sgmnt_rlp_alt_desc = 'MID-MARKET SMALL')
