WITH systems AS {{unit_systems}},
flows AS (
    SELECT year(xact_start)::INTEGER AS loan_year, o.system_id AS owner_system, l.system_id AS lender_system,
           count(*) AS loans, count(DISTINCT target_copy) AS item_count
    FROM {{title_loans}} JOIN systems o ON o.unit = owning_lib JOIN systems l ON l.unit = circ_lib
    WHERE xact_start IS NOT NULL GROUP BY ALL
)
SELECT f.*, f.loans / sum(f.loans) OVER (PARTITION BY f.loan_year, f.owner_system) AS owner_share,
       f.loans - coalesce(back.loans, 0) AS net_loans
FROM flows f LEFT JOIN flows back
  ON back.loan_year = f.loan_year AND back.owner_system = f.lender_system
 AND back.lender_system = f.owner_system
