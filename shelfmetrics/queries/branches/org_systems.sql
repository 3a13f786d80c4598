WITH systems AS {{unit_systems}},
depths AS (
    SELECT c.descendant AS unit, c.distance AS depth
    FROM {{org_closure}} c JOIN org_unit root ON root.id = c.ancestor AND root.parent_ou IS NULL
),
pools AS (SELECT system_id, string_agg(unit, ',' ORDER BY unit) AS members FROM systems GROUP BY ALL)
SELECT o.id, d.depth, s.system_id, p.members
FROM org_unit o
LEFT JOIN depths d ON d.unit = o.id
LEFT JOIN systems s ON s.unit = o.id
LEFT JOIN pools p ON p.system_id = s.system_id
