-- One consolidated WIRELESS contact per raw BAN text: distinct rows, then independent maxima.
SELECT ban, MAX(email_address) AS cg_email, MAX(first_name) AS cg_first_nm, MAX(phone_nbr) AS cg_phone_nbr,
       MAX(profile_slid) AS cg_profile_slid, MAX(fn_ind) AS cg_fn_ind
FROM (SELECT DISTINCT ban, email_address, first_name, phone_nbr, profile_slid, fn_ind
      FROM customer_contact WHERE account_type = 'WIRELESS')
GROUP BY ban
