SELECT h.id AS hold_id, t.bibid, coalesce(d.current_request_count, 0) AS current_request_count
FROM hold_request h
JOIN {{hold_target_bibs}} t ON t.hold_id = h.id
LEFT JOIN {{unit_systems}} s ON s.unit = h.pickup_lib
LEFT JOIN {{hold_demand_by_system}} d ON d.bibid = t.bibid AND d.system_id = s.system_id
