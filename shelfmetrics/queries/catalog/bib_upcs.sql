WITH texts AS (
    SELECT bibid AS id, (field_no, subfield_no) AS place, value
    FROM {{marc_subfields}} WHERE tag = '024' AND code = 'a'
)
SELECT id, rendered AS upc FROM bib_record LEFT JOIN {{rendered_lists}} USING (id)
