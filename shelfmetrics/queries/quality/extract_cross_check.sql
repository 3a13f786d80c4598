WITH exported AS (SELECT * FROM {{full_run_ids}} ANTI JOIN {{unknown_codes}} USING (dataset, id)),
circs AS {{extract_circs}},
used (link, dataset, id) AS (
    SELECT 'items.bibid', 'bibs', bibid FROM {{placed_items}} JOIN exported ON dataset = 'items' AND id = copyid
    UNION ALL SELECT 'circs.bibid', 'bibs', bibid FROM circs
    UNION ALL SELECT 'circs.copyid', 'items', copyid FROM circs
    UNION ALL SELECT 'circs.patron_id', 'patrons', patron_id FROM circs
    UNION ALL SELECT 'holds.bibid', 'bibs', bibid FROM {{extract_holds}}
)
SELECT link, count(u.dataset) AS row_count, count(u.dataset) - count(u.id) AS null_rows,
       count(u.id) FILTER (e.id IS NULL) AS missing_rows,
       count(DISTINCT u.id) FILTER (e.id IS NULL) AS missing_keys
FROM unnest(['items.bibid', 'circs.bibid', 'circs.copyid', 'circs.patron_id', 'holds.bibid']) AS links (link)
LEFT JOIN used u USING (link)
LEFT JOIN exported e ON e.dataset = u.dataset AND e.id = u.id
GROUP BY link
