-- Posting month of every bill cycle as of 2026-09-16: this month unless the close day has passed.
SELECT bl_cyc_id, bill_mkt_geo_id,
       CASE WHEN bl_cyc_clos_day <> 0 AND bl_cyc_clos_day >= 16 THEN '09-2026' ELSE '10-2026' END AS posting_month
FROM bill_cycle
