SELECT DISTINCT dataset, id FROM {{change_times}}
WHERE unit IN {{scope_units}} AND changed > '2025-08-01 15:00:00+00'
