WITH cohorts AS (
    SELECT id, date_trunc('quarter', create_date)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM patron
)
SELECT cohort, (date_diff('month', cohort, xact_start::DATE) // 3)::INTEGER AS quarters_since, cohort_size,
       count(DISTINCT usr) AS borrowers, count(*) AS loans, count(DISTINCT usr) / cohort_size AS retention
FROM circulation JOIN cohorts p ON p.id = usr
WHERE xact_start::DATE >= cohort
GROUP BY 1, 2, 3
