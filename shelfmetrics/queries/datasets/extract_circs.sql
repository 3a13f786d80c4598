SELECT * FROM {{scope_loans}} WHERE checkout_date > '2022-09-01 00:00:00+00'
