WITH typed AS (
    SELECT record AS id, 1 AS choice, value FROM bib_field WHERE tag = '020' AND subfield IN ('a', 'z')
    UNION ALL
    SELECT id, 2, unnest(summary_isbn) FROM bib_record
),
texts AS (
    SELECT id, (-length(token), token) AS place, token AS value
    FROM (SELECT id, choice, regexp_extract(value, '^[\s\v]*([^\s\v():.]*)', 1) AS token FROM typed)
    WHERE length(token) < 14
    QUALIFY choice = min(choice) OVER (PARTITION BY id)
)
SELECT id, rendered AS isbn FROM bib_record LEFT JOIN {{rendered_lists}} USING (id)
