-- Expiring total over all items and the estimated next bill of each promotion-expiry account.
SELECT DISTINCT ban,
       CAST(COALESCE(list_sum(list_transform(promo_details, lambda x: COALESCE(x.credit_amount, 0))), 0)
            AS DECIMAL(38,2)) AS total_expiring_amount,
       CAST(COALESCE(current_total_balance_due, 0)
            - COALESCE(list_sum(list_transform(promo_details, lambda x: COALESCE(x.credit_amount, 0))), 0)
            AS DECIMAL(38,2)) AS estimated_next_bill,
       COALESCE(completed_promo_count, 0) AS total_expiring_promos
FROM {{promotion_expiry_audience}} a
