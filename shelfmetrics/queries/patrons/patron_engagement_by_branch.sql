WITH classed AS (
    SELECT *, CASE
        WHEN id IN (SELECT usr FROM circulation WHERE xact_start > '2024-09-01 00:00:00+00') THEN 1
        WHEN id IN (SELECT usr FROM patron_activity WHERE event_time > '2024-09-01 00:00:00+00') THEN 2
        WHEN id IN (SELECT usr FROM circulation UNION SELECT usr FROM patron_activity) THEN 3
        ELSE 4 END AS class
    FROM patron JOIN {{patron_status}} ON patronid = id
)
SELECT home_ou, patron_status, o.shortname AS patron_branch, count(*) AS patrons,
       count(*) FILTER (expire_date <= '2025-09-01 00:00:00+00') AS expired,
       count(*) FILTER (class = 1) AS borrowing, count(*) FILTER (class = 2) AS online_only,
       count(*) FILTER (class = 3) AS lapsed, count(*) FILTER (class = 4) AS never_used
FROM classed LEFT JOIN org_unit o ON o.id = home_ou
GROUP BY ALL
