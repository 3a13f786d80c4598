WITH counted AS (
    SELECT system_id, year(xact_start)::INTEGER AS loan_year, bibid, count(*) AS loans,
           count(DISTINCT usr) AS borrowers
    FROM {{title_loans}} JOIN {{unit_systems}} s ON s.unit = circ_lib
    WHERE xact_start IS NOT NULL GROUP BY ALL
)
SELECT system_id, loan_year,
       row_number() OVER (PARTITION BY system_id, loan_year ORDER BY loans DESC, bibid)::INTEGER AS place,
       bibid, b.title, b.author, loans, borrowers
FROM counted LEFT JOIN bib_record b ON b.id = bibid
QUALIFY place <= 10
