SELECT a.usr AS requested_id, p.*
FROM patron_activity a LEFT JOIN {{patron_descriptions}} p ON p.patronid = a.usr
WHERE a.usr IS NOT NULL
