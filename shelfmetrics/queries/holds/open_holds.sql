SELECT id, hold_type, target, pickup_lib, request_time, expire_time
FROM hold_request
WHERE cancel_time IS NULL AND fulfillment_time IS NULL
  AND (expire_time IS NULL OR expire_time > '2025-09-01 00:00:00+00')
