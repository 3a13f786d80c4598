WITH items AS (SELECT *, count(*) OVER (PARTITION BY bibid) AS copies FROM {{placed_items}} WHERE live)
SELECT copyid, bibid, owning_lib, last_checkout, circ_count, copies = 1 AS last_copy,
       bibid IN (SELECT bibid FROM {{hold_demand_by_system}}) AS has_demand
FROM items JOIN {{item_usage}} USING (copyid)
WHERE create_date <= '2022-09-01 00:00:00+00'
  AND copyid NOT IN (
      SELECT target_copy FROM circulation WHERE xact_start > '2022-09-01 00:00:00+00' OR xact_finish IS NULL
  )
