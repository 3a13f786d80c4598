WITH overdue AS (
    SELECT *, DATE '2025-09-01' - due_date::DATE AS late FROM circulation
    WHERE checkin_time IS NULL AND xact_finish IS NULL AND due_date < '2025-09-01 00:00:00+00'
)
SELECT circ_lib,
       CASE WHEN late > 365 THEN '366+' WHEN late > 90 THEN '91-365' WHEN late > 30 THEN '31-90'
            WHEN late > 7 THEN '8-30' ELSE '1-7' END AS age_band,
       o.shortname AS branch, count(*) AS loans, count(DISTINCT usr) AS borrowers,
       count(DISTINCT usr) FILTER (p.barred) AS barred_borrowers, min(due_date) AS oldest_due
FROM overdue LEFT JOIN org_unit o ON o.id = circ_lib LEFT JOIN patron p ON p.id = usr
GROUP BY ALL
