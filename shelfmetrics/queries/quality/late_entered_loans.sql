SELECT circ_id, circ_lib, xact_start AS checkout_date, entered_at,
       (epoch_us(entered_at) - epoch_us(xact_start)) / 86400e6 AS days_late
FROM circulation JOIN circulation_entry ON circ_id = id
WHERE entered_at > xact_start + INTERVAL 5 HOUR
