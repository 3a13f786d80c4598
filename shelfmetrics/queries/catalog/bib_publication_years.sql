WITH texts AS (
    SELECT bibid AS id, (field_no, subfield_no) AS place, digits AS value
    FROM (SELECT *, regexp_replace(value, '[^0-9]', '', 'g') AS digits FROM {{marc_subfields}})
    WHERE tag IN ('260', '264') AND code = 'c' AND length(digits) = 4
    QUALIFY tag = min(tag) OVER (PARTITION BY bibid)
)
SELECT id, rendered AS publication_date FROM bib_record LEFT JOIN {{rendered_lists}} USING (id)
