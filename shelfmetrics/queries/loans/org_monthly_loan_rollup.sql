WITH months AS (
    SELECT ancestor AS unit_id, date_trunc('month', xact_start)::DATE AS month_start, o.shortname,
           count(*) AS loans, count(*) FILTER (distance = 0) AS own_loans
    FROM circulation JOIN {{org_closure}} ON descendant = circ_lib JOIN org_unit o ON o.id = ancestor
    WHERE xact_start IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       sum(m.loans) OVER (PARTITION BY m.unit_id, year(m.month_start) ORDER BY m.month_start)::BIGINT
           AS ytd_loans,
       coalesce(p.loans, 0) AS prev_year_loans
FROM months m LEFT JOIN months p ON p.unit_id = m.unit_id AND p.month_start = m.month_start - INTERVAL 1 YEAR
