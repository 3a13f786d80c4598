WITH texts AS (
    SELECT bibid AS id, (field_no, subfield_no) AS place, value
    FROM {{marc_subfields}}
    WHERE tag IN ('260', '264') AND code = 'b' AND length(value) > 2
    QUALIFY tag = min(tag) OVER (PARTITION BY bibid)
)
SELECT id, rendered AS publisher FROM bib_record LEFT JOIN {{rendered_lists}} USING (id)
