WITH earlier (dataset, id, old_row) AS (
    SELECT 'bibs', id, to_json(t) FROM {{extract_bibs}} t
    UNION ALL SELECT 'items', copyid, to_json(t) FROM {{extract_items}} t
    UNION ALL SELECT 'circs', circ_id, to_json(t) FROM {{scope_loans}} t
        WHERE checkout_date > '1000-01-01 00:00:00+00'
    UNION ALL SELECT 'patrons', patronid, to_json(t) FROM {{extract_patrons}} t
    UNION ALL SELECT 'holds', hold_id, to_json(t) FROM {{extract_holds}} t
),
afterwards (dataset, id, new_row) AS (
    SELECT 'bibs', id, to_json(t) FROM {{later extract_bibs}} t
    UNION ALL SELECT 'items', copyid, to_json(t) FROM {{later extract_items}} t
    UNION ALL SELECT 'circs', circ_id, to_json(t) FROM {{later scope_loans}} t
        WHERE checkout_date > '1000-01-01 00:00:00+00'
    UNION ALL SELECT 'patrons', patronid, to_json(t) FROM {{later extract_patrons}} t
    UNION ALL SELECT 'holds', hold_id, to_json(t) FROM {{later extract_holds}} t
),
compared AS (
    SELECT dataset, id,
           CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change,
           [
               name FOR name IN json_keys(old_row)
               IF name != 'report_time' AND json_extract(old_row, name)::VARCHAR != json_extract(new_row, name)::VARCHAR
           ] AS differing
    FROM earlier FULL JOIN afterwards USING (dataset, id)
)
SELECT c.dataset, c.id, change, if(change = 'changed', array_to_string(differing, ','), NULL) AS changed_columns,
       change != 'removed' AND d.id IS NOT NULL AS in_diff
FROM compared c LEFT JOIN {{later changed_record_ids}} d ON d.dataset = c.dataset AND d.id = c.id
WHERE change != 'changed' OR len(differing) > 0
