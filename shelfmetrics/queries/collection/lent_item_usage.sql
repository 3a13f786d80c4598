-- The usage figures of every item id that has loans.
SELECT target_copy AS copyid, max(xact_start) AS last_checkout, max(xact_finish) AS last_checkin_date,
       max(due_date) FILTER (xact_finish IS NULL) AS due_date,
       count(*) FILTER (year(xact_start) = 2025) AS ytd_circ_count, count(*) AS circ_count
FROM circulation GROUP BY ALL
