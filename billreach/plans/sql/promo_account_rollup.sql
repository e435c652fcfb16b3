-- The per-BAN promotion payload without contacts: one row per BAN of the audience.
SELECT DISTINCT ban, acct_id, curr_fan_id, bill_sys_geo_id, completed_promo_count, bill_cycle_id, bill_close_day,
       current_bill_cycle_date, current_bill_month_year, current_total_balance_due, promo_details
FROM {{promotion_expiry_audience}} a
