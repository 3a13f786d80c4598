SELECT t.hold_id, bibid, system_id,
       row_number() OVER (PARTITION BY bibid, system_id ORDER BY request_time, h.id) AS queue_position,
       count(*) OVER (PARTITION BY bibid, system_id) AS queue_length,
       (DATE '2025-09-01' - request_time::DATE)::INTEGER AS days_waiting
FROM {{open_holds}} h
JOIN {{hold_target_bibs}} t ON t.hold_id = h.id
JOIN {{unit_systems}} s ON s.unit = h.pickup_lib
WHERE h.hold_type IN ('T', 'C', 'V', 'P', 'M') AND bibid IS NOT NULL
