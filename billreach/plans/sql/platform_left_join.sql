-- Every line with the platform handlers whose FAN reads as the same number.
SELECT s.srv_accs_id, s.curr_fan_id, p.pltfm_hndlr FROM subscription s
LEFT JOIN fan_platform p
  ON TRY_CAST(NULLIF(TRIM(p.fan_id), '') AS DECIMAL(38,0)) = TRY_CAST(NULLIF(TRIM(s.curr_fan_id), '') AS DECIMAL(38,0))
