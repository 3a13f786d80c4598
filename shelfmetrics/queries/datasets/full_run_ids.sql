-- The records that a full run of the standard scope selects.
SELECT DISTINCT dataset, id FROM {{change_times}}
WHERE unit IN {{scope_units}}
  AND changed > if(dataset = 'circs', '2022-09-01 00:00:00+00', '1000-01-01 00:00:00+00')::TIMESTAMPTZ
