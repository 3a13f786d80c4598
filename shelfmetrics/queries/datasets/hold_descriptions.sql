-- Every hold as a lookup describes it, whether or not its pickup branch is known.
SELECT hold_id, bibid, o.shortname AS branch, current_request_count,
       if(o.id IS NULL, NULL, TIMESTAMPTZ '2025-09-01 00:00:00+00') AS report_time
FROM hold_request h JOIN {{hold_demand}} ON hold_id = h.id LEFT JOIN org_unit o ON o.id = h.pickup_lib
