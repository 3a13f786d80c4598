WITH systems AS {{unit_systems}},
spans AS (
    SELECT system_id, xact_start::DATE AS first_out, coalesce(checkin_time, xact_finish)::DATE AS ended,
           if(ended < first_out, first_out, ended) AS last_out
    FROM circulation JOIN systems ON unit = circ_lib WHERE xact_start IS NOT NULL
),
calendar AS (
    SELECT system_id,
           unnest(generate_series(DATE '2022-09-01', DATE '2025-08-31', INTERVAL 1 DAY))::DATE AS calendar_day
    FROM systems WHERE unit = system_id
)
SELECT c.system_id, calendar_day, count(*) FILTER (first_out = calendar_day) AS checkouts,
       count(*) FILTER (last_out = calendar_day) AS returned,
       count(first_out) FILTER (last_out IS DISTINCT FROM calendar_day) AS outstanding
FROM calendar c LEFT JOIN spans s
  ON s.system_id = c.system_id AND calendar_day BETWEEN first_out AND coalesce(last_out, DATE '9999-01-01')
GROUP BY ALL
