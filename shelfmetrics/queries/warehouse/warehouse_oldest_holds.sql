WITH oldest AS (
    SELECT first(id ORDER BY request_time, id) AS requested_id FROM {{open_holds}}
    WHERE hold_type IN ('T', 'V', 'C', 'P', 'M') GROUP BY hold_type
)
SELECT requested_id, h.*
FROM oldest LEFT JOIN {{hold_descriptions}} h ON h.hold_id = requested_id AND branch IS NOT NULL
