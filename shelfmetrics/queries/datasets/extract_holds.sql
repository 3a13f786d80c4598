SELECT hold_id, bibid, o.shortname AS branch, current_request_count,
       TIMESTAMPTZ '2025-09-01 00:00:00+00' AS report_time
FROM {{open_holds}} h JOIN {{hold_demand}} ON hold_id = h.id JOIN org_unit o ON o.id = h.pickup_lib
WHERE h.pickup_lib IN {{scope_units}} AND h.request_time > '1000-01-01 00:00:00+00'
