SELECT usr AS patronid, max(event_time) AS patron_last_active
FROM patron_activity WHERE usr IS NOT NULL GROUP BY usr
