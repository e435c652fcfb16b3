-- Every account with its WIRELESS contact rows on trimmed BAN.
SELECT a.acct_id, a.acct_nbr, c.email_address, c.first_name, c.phone_nbr, c.profile_slid, c.fn_ind
FROM billing_account a
LEFT JOIN (SELECT * FROM customer_contact WHERE account_type = 'WIRELESS') c ON TRIM(c.ban) = TRIM(a.acct_nbr)
