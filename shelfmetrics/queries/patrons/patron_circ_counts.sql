SELECT p.id AS patronid,
       count(*) FILTER (year(xact_start) = 2025) AS patron_circ_ytd,
       count(*) FILTER (year(xact_start) = 2024) AS patron_prev_year_circ_count,
       count(c.id) AS patron_circ_count,
       max(xact_start) AS patron_last_checkout_date
FROM patron p LEFT JOIN circulation c ON c.usr = p.id
GROUP BY ALL
