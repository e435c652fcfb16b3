-- Email and SMS channel rows of each pending account with their transaction ids.
WITH r AS (
    SELECT ban, acct_id,
           NULLIF(CASE WHEN COALESCE(cg_profile_slid <> '', FALSE) THEN cg_profile_slid ELSE cg_email END, '')
               AS email,
           NULLIF(cg_phone_nbr, '') AS phone,
           'run-20260916-0001:PENDING_CREDITS:' || CASE WHEN COALESCE(ban, '') = '' THEN CAST(acct_id AS VARCHAR)
                                                        ELSE ban END AS k
    FROM {{pending_credits_audience}} a
)
SELECT ban, 'EMAIL' AS channel_type, email AS address, k || '-email' AS transaction_id FROM r WHERE email IS NOT NULL
UNION ALL
SELECT ban, 'SMS' AS channel_type, phone AS address, k || '-sms' AS transaction_id FROM r WHERE phone IS NOT NULL
