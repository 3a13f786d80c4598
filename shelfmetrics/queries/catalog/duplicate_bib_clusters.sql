WITH RECURSIVE isbns AS (
    SELECT record AS id, lower(replace(regexp_extract(value, '^[\s\v]*([^\s\v():.]*)', 1), '-', '')) AS shared
    FROM bib_field WHERE tag = '020' AND subfield IN ('a', 'z')
),
keyed AS (
    SELECT * FROM (
        SELECT * FROM isbns WHERE regexp_full_match(shared, '\d{13}|\d{9}[\dx]') AND trim(shared, '0') != ''
        UNION
        SELECT source, 'work ' || metarecord FROM metarecord_map
    ) WHERE id IN (SELECT id FROM bib_record)
),
reached (id, other) AS (
    SELECT id, id FROM bib_record
    UNION
    SELECT b.id, r.other
    FROM reached r JOIN keyed a ON a.id = r.id JOIN keyed b ON b.shared = a.shared
    WHERE b.id > r.other
)
SELECT id AS bibid, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached GROUP BY id
