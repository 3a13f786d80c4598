WITH texts AS (SELECT value FROM bib_field)
SELECT f.record, f.tag, f.subfield, f.value, c.normalized
FROM bib_field f LEFT JOIN {{comparison_forms}} c ON c.value = f.value
