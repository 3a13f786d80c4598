SELECT usr AS patronid, street1, street2, city, state, post_code AS zip
FROM patron_address
QUALIFY id = max(id) OVER (PARTITION BY usr)
