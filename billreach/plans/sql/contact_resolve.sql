-- Resolved contact of each pending account: a non-empty login registers and replaces the email.
SELECT ban, COALESCE(cg_first_nm, '') AS first_name,
       COALESCE(cg_profile_slid <> '', FALSE) AS online_registered,
       NULLIF(CASE WHEN COALESCE(cg_profile_slid <> '', FALSE) THEN cg_profile_slid ELSE cg_email END, '') AS email,
       NULLIF(cg_phone_nbr, '') AS phone
FROM {{pending_credits_audience}} a
