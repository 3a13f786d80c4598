-- The table after all edits in the feed, with the change_id of each row's version.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS change_id FROM main.hold_request
    UNION ALL BY NAME
    SELECT hold_id AS id, hold_type, target, pickup_lib, request_time, cancel_time, expire_time, fulfillment_time,
           change_id
    FROM source_change
    WHERE table_name = 'hold_request' AND columns(['hold_id', 'target', 'pickup_lib', 'request_time']) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
