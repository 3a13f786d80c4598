WITH candidates AS (
    SELECT dataset, id, count(*) FILTER (changed > '1000-01-01 00:00:00+00') AS usable_times
    FROM {{change_times}}
    WHERE unit IN {{scope_units}} AND dataset IN ('items', 'circs', 'patrons')
    GROUP BY ALL
)
SELECT dataset, id, reason FROM candidates JOIN {{unknown_codes}} USING (dataset, id)
UNION ALL
SELECT dataset, id, 'no_change_time' FROM candidates WHERE usable_times = 0
