SELECT i.id AS copyid, last_checkout, last_checkin_date, due_date,
       coalesce(ytd_circ_count, 0) AS ytd_circ_count, coalesce(circ_count, 0) AS circ_count
FROM item_copy i LEFT JOIN {{lent_item_usage}} u ON u.copyid = i.id
