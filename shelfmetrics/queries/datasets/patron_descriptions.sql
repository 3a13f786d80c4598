-- The exported columns of every patron whose home branch is known.
SELECT p.id AS patronid, expire_date AS exiration_date, o.shortname AS patron_branch, patron_status,
       patron_circ_ytd, patron_prev_year_circ_count, patron_circ_count,
       (SELECT max(event_time) FROM patron_activity WHERE usr = p.id) AS patron_last_active,
       patron_last_checkout_date, create_date AS patron_create_date, street1, street2, city, state, zip
FROM patron p
JOIN org_unit o ON o.id = p.home_ou
JOIN {{patron_status}} s ON s.patronid = p.id
JOIN {{patron_circ_counts}} c ON c.patronid = p.id
LEFT JOIN {{latest_address}} a ON a.patronid = p.id
