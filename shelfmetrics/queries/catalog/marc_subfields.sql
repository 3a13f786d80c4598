WITH records AS (
    SELECT id, regexp_extract_all(xml, '(?s)<datafield[^<>]*/>|<datafield.*?</datafield>') AS found
    FROM {{well_formed_records}}
),
fields AS (SELECT id, generate_subscripts(found, 1) AS field_no, unnest(found) AS field FROM records),
tagged AS (
    SELECT id, field_no, nullif(regexp_extract(field, '^[^>]*\stag=["'']([^"'']*)', 1), '') AS tag,
           regexp_extract_all(field, '<subfield[^<>]*>[^<]*') AS found
    FROM fields
),
slots AS (SELECT id, field_no, tag, generate_subscripts(found, 1) AS n, unnest(found) AS slot FROM tagged),
decoded AS (
    SELECT id AS bibid, field_no::INTEGER AS field_no, n::INTEGER AS subfield_no, tag,
           nullif(regexp_extract(slot, '^[^>]*\scode=["'']([^"'']*)', 1), '') AS code,
           trim(array_to_string(list_transform(
               regexp_extract_all(regexp_replace(slot, '^[^>]*>', ''), '&[^;]*;|[^&]+'),
               lambda piece: CASE
                   WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INTEGER)
                   WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
                   WHEN piece = '&amp;' THEN '&'
                   WHEN piece = '&lt;' THEN '<'
                   WHEN piece = '&gt;' THEN '>'
                   WHEN piece = '&quot;' THEN '"'
                   WHEN piece = '&apos;' THEN ''''
                   ELSE piece
               END
           ), ''), E' \t\n\r') AS value
    FROM slots
)
SELECT * FROM decoded WHERE value != ''
