WITH runs (run_no, prefix, names, descendants, forced) AS (
    VALUES (1, 'library', ['arven'], true, false), (2, 'library', ['arven', 'arven-01'], true, false),
           (3, 'library', ['arven'], false, false), (4, 'other', ['arven'], true, false),
           (5, 'library', ['arven'], true, true), (6, 'library', ['arven'], true, false)
),
members AS (
    SELECT DISTINCT run_no, c.descendant AS unit
    FROM {{org_closure}} c
    JOIN org_unit o ON o.id = c.ancestor
    JOIN runs ON list_contains(names, lower(o.shortname)) AND (descendants OR distance = 0)
),
keyed AS (
    SELECT run_no, forced, TIMESTAMPTZ '2025-07-31 20:00:00+00' + to_hours(24 * run_no) AS clock,
           prefix || '_' || coalesce(string_agg(unit, ',' ORDER BY unit::VARCHAR), '-1') AS state_key
    FROM runs LEFT JOIN members USING (run_no) GROUP BY run_no, forced, prefix
),
marked AS (SELECT *, lag(clock) OVER (PARTITION BY state_key ORDER BY run_no) AS previous_run FROM keyed),
planned AS (SELECT *, if(forced, NULL, previous_run - INTERVAL 5 HOUR) AS since FROM marked)
SELECT run_no, state_key, previous_run, if(since IS NULL, 'full', 'diff') AS job_type, since,
       count(*) FILTER (
           xact_start > if(forced, clock - INTERVAL 3 YEAR, coalesce(since, '1000-01-01 00:00:00+00'))
       ) AS loans
FROM planned LEFT JOIN members USING (run_no) LEFT JOIN {{title_loans}} ON live AND owning_lib = unit
GROUP BY ALL
