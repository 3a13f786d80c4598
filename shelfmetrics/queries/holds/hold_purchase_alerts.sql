WITH owned AS (
    SELECT bibid, system_id FROM {{placed_items}} i LEFT JOIN {{unit_systems}} s ON s.unit = i.owning_lib
    WHERE live
),
supplied AS (
    SELECT d.bibid, d.system_id, current_request_count, count(o.bibid) AS anywhere,
           count(*) FILTER (o.system_id = d.system_id) AS copies
    FROM {{hold_demand_by_system}} d LEFT JOIN owned o ON o.bibid = d.bibid
    GROUP BY ALL
)
SELECT bibid, system_id, b.title, current_request_count, copies, anywhere - copies AS copies_elsewhere,
       (current_request_count + 1) // 2 - copies AS copies_to_buy
FROM supplied LEFT JOIN bib_record b ON b.id = bibid
WHERE current_request_count > 2 * copies
