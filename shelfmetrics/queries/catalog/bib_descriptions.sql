-- The exported fields of every record.
SELECT *
FROM {{bib_isbns}}
JOIN {{bib_upcs}} USING (id)
JOIN {{bib_format}} USING (id)
JOIN {{bib_title_author}} USING (id)
JOIN {{bib_publication_years}} USING (id)
JOIN {{bib_publishers}} USING (id)
