WITH exported AS (
    SELECT * FROM {{exportable_changes}} WHERE unit IN {{scope_units}} AND changed > '1000-01-01 00:00:00+00'
)
SELECT dataset, 'full' AS job_type, 'library_full_' || dataset || '_2025-09-01' AS name, header,
       count(DISTINCT id) AS records, TIMESTAMPTZ '2025-09-01 00:00:00+00' AS last_run
FROM {{dataset_headers}} LEFT JOIN exported USING (dataset)
GROUP BY dataset, header
