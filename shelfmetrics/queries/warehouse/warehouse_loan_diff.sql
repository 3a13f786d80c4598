SELECT * FROM {{scope_loans}} WHERE checkout_date > '2025-08-01 15:00:00+00'
