WITH exported AS (SELECT * FROM {{full_run_ids}} ANTI JOIN {{unknown_codes}} USING (dataset, id))
SELECT dataset, 'full' AS job_type, count(id) AS records
FROM {{dataset_headers}} LEFT JOIN exported USING (dataset)
GROUP BY dataset
