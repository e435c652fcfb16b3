-- Last four characters of each line's account number and phone.
SELECT s.srv_accs_id, RIGHT(COALESCE(a.acct_nbr, ''), 4) AS ban_last4,
       RIGHT(COALESCE(s.curr_srv_accs_nbr, ''), 4) AS line_last4
FROM subscription s LEFT JOIN billing_account a ON s.acct_id = a.acct_id
