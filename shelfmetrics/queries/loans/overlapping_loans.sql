SELECT id AS circ_id, target_copy AS copyid, xact_start AS checkout_date,
       max(coalesce(checkin_time, xact_finish, TIMESTAMPTZ '2025-09-01 00:00:00+00')) OVER (
           PARTITION BY target_copy ORDER BY xact_start, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS out_until,
       id > min(id) OVER (PARTITION BY target_copy, xact_start, circ_lib, usr) AS double_scan
FROM circulation
WHERE xact_start IS NOT NULL
QUALIFY xact_start < out_until
