WITH texts AS (
    SELECT id, generate_subscripts(summary_isbn, 1) AS place, unnest(summary_isbn) AS value FROM bib_record
)
SELECT id,
       CASE WHEN len(summary_isbn) = 0 THEN ''
            WHEN list_count(summary_isbn) = len(summary_isbn) THEN lists.rendered END AS rendered
FROM bib_record LEFT JOIN {{rendered_lists}} lists USING (id)
