WITH waiting AS (
    SELECT b.author, b.title, b.mat_type, d.current_request_count
    FROM {{open_holds}} h JOIN {{hold_demand}} d ON d.hold_id = h.id JOIN {{bib_descriptions}} b ON b.id = d.bibid
),
forms AS (WITH texts AS (SELECT unnest([author, title]) AS value FROM waiting) FROM {{comparison_forms}})
SELECT coalesce(a.normalized, '') AS author, mat_type, count(*) AS holds,
       count(DISTINCT nullif(t.normalized, '')) AS titles, max(current_request_count) AS peak_demand
FROM waiting w LEFT JOIN forms a ON a.value = w.author LEFT JOIN forms t ON t.value = w.title
GROUP BY ALL
