SELECT record AS bibid, regexp_extract(value, '^[\s\v]*([^\s\v():.]*)', 1) AS token
FROM bib_field WHERE tag = '020' AND subfield IN ('a', 'z') AND length(token) < 14
