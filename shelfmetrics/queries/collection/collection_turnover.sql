SELECT i.owning_lib, coalesce(l.label, 'unknown') AS collection_code, o.shortname AS owning_branch,
       count(*) AS item_count, count(*) FILTER (u.circ_count = 0) AS never_lent,
       count(*) FILTER (
           copyid IN (SELECT target_copy FROM circulation WHERE checkin_time IS NULL AND xact_finish IS NULL)
       ) AS on_loan,
       sum(u.circ_count)::BIGINT AS circ_count, sum(u.ytd_circ_count)::BIGINT AS ytd_circ_count,
       sum(u.ytd_circ_count) / count(*) AS turnover
FROM {{placed_items}} i
JOIN {{item_usage}} u USING (copyid)
LEFT JOIN code_label l ON l.kind = 'location' AND l.id = i.location
LEFT JOIN org_unit o ON o.id = i.owning_lib
WHERE live
GROUP BY 1, 2, 3
