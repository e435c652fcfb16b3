-- Lines whose FAN, read as a number, is a small-business FAN.
SELECT s.srv_accs_id, s.curr_fan_id FROM subscription s
WHERE TRY_CAST(NULLIF(TRIM(s.curr_fan_id), '') AS DECIMAL(38,0)) IN (
    SELECT fan_id FROM org_hierarchy
    WHERE fincl_lblty_cd = 'CRU' AND rpt_acct_nbr IS NOT NULL AND fan_nm IS NOT NULL
      AND (ent_type_cd = 'SBA' OR mblty_sgmnt_rlp_alt_desc = 'MID-MARKET SMALL'))
