-- Current and next bill month labels of each promotion-expiry account.
SELECT DISTINCT ban, COALESCE(strftime(current_bill_cycle_date, '%m-%Y'), '') AS curr_bill_date,
       COALESCE(strftime(current_bill_cycle_date + INTERVAL 1 MONTH, '%m-%Y'), '') AS next_bill_date,
       strftime(current_bill_cycle_date, '%b %Y') AS month_label
FROM {{promotion_expiry_audience}} a
