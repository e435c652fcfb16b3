-- Current statements (flag exactly Y) of region-2 accounts.
SELECT s.acct_id, s.bill_sys_geo_id, s.bl_cyc_dt, s.tot_bal_due_amt FROM bill_statement s
WHERE s.curr_blng_ind = 'Y'
  AND EXISTS (SELECT 1 FROM billing_account a WHERE a.acct_id = s.acct_id AND a.bill_sys_geo_id = s.bill_sys_geo_id
                                              AND a.bill_sys_geo_id = 2)
