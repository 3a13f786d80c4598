-- Every record that a run can select, with each unit and time by which it can be selected.
SELECT 'bibs' AS dataset, b.id, v.owning_lib AS unit, unnest([b.edit_date, v.edit_date]) AS changed
FROM bib_record b JOIN bib_volume v ON v.record = b.id AND NOT v.deleted
UNION ALL
SELECT 'items', copyid, owning_lib, unnest([item_edited, volume_edited]) FROM {{placed_items}} WHERE live
UNION ALL
SELECT 'circs', id, owning_lib, xact_start FROM {{title_loans}} WHERE live
UNION ALL
SELECT 'patrons', id, home_ou, last_update_time FROM patron WHERE NOT deleted
UNION ALL
SELECT 'holds', id, pickup_lib, request_time FROM {{open_holds}}
