WITH units AS {{scope_units}},
items AS (SELECT * FROM {{placed_items}} WHERE owning_lib IN (FROM units))
SELECT 'items' AS dataset, copyid AS id, 'deleted' AS change FROM items
WHERE item_deleted AND item_edited > '2025-08-01 15:00:00+00'
   OR volume_deleted AND volume_edited > '2025-08-01 15:00:00+00'
UNION
SELECT 'items', copyid, 'used' FROM items JOIN circulation ON target_copy = copyid
WHERE live AND (item_edited > '2025-08-01 15:00:00+00' OR volume_edited > '2025-08-01 15:00:00+00') IS NOT TRUE
  AND (xact_start > '2025-08-01 15:00:00+00' OR xact_finish > '2025-08-01 15:00:00+00')
UNION
SELECT 'circs', id, 'returned' FROM items JOIN circulation ON target_copy = copyid
WHERE live AND xact_start <= '2025-08-01 15:00:00+00' AND checkin_time > '2025-08-01 15:00:00+00'
UNION
SELECT 'patrons', id, 'deleted' FROM patron
WHERE deleted AND home_ou IN (FROM units) AND last_update_time > '2025-08-01 15:00:00+00'
UNION
SELECT 'holds', id, 'closed' FROM hold_request
WHERE pickup_lib IN (FROM units) AND request_time <= '2025-08-01 15:00:00+00'
  AND least(cancel_time, fulfillment_time, expire_time) > '2025-08-01 15:00:00+00'
  AND least(cancel_time, fulfillment_time, expire_time) <= '2025-09-01 00:00:00+00'
