WITH sound AS {{well_formed_records}},
recorded AS (SELECT bibid, tag, code, value FROM {{marc_subfields}} WHERE tag IS NOT NULL AND code IS NOT NULL),
indexed AS (
    SELECT record, tag, subfield, trim(value, E' \t\n\f\r' || chr(11)) AS trimmed
    FROM bib_field WHERE subfield IS NOT NULL AND trimmed != ''
)
SELECT id AS bibid, 'malformed_marc' AS problem FROM bib_record ANTI JOIN sound USING (id)
UNION SELECT id, 'no_title' FROM bib_record WHERE regexp_full_match(coalesce(title, ''), '[\s\v]*')
UNION SELECT id, 'no_format' FROM bib_record WHERE attrs['icon_format'] IS NULL
UNION SELECT id, 'not_indexed' FROM bib_record ANTI JOIN bib_field ON record = id
UNION SELECT bibid, 'index_differs'
      FROM ((FROM recorded EXCEPT FROM indexed) UNION (FROM indexed EXCEPT FROM recorded))
      WHERE bibid IN (SELECT id FROM sound) AND bibid IN (SELECT record FROM bib_field)
