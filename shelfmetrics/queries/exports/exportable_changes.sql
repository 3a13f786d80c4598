-- The change times of those records that get a row once they are selected.
SELECT * FROM {{change_times}} ANTI JOIN {{unknown_codes}} USING (dataset, id)
