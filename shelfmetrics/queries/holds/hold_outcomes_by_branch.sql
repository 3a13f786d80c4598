WITH ended AS (
    SELECT *, epoch_us(fulfillment_time) - epoch_us(request_time) AS wait,
           CASE WHEN fulfillment_time IS NOT NULL THEN 'fulfilled'
                WHEN cancel_time IS NOT NULL THEN 'cancelled'
                WHEN expire_time <= '2025-09-01 00:00:00+00' THEN 'expired' END AS outcome
    FROM hold_request
)
SELECT pickup_lib, year(request_time)::INTEGER AS request_year, o.shortname AS branch, count(*) AS holds,
       count(*) FILTER (outcome = 'fulfilled') AS fulfilled,
       count(*) FILTER (outcome = 'cancelled') AS cancelled,
       count(*) FILTER (outcome = 'expired') AS expired,
       count(*) FILTER (outcome IS NULL) AS still_open,
       median(wait) FILTER (wait >= 0) / 86400e6 AS median_wait_days
FROM ended LEFT JOIN org_unit o ON o.id = pickup_lib
GROUP BY ALL
