-- Each unit that lies in a library system, with that system.
SELECT c.descendant AS unit, s.id AS system_id
FROM {{org_closure}} c
JOIN org_unit s ON s.id = c.ancestor
JOIN org_unit root ON root.id = s.parent_ou AND root.parent_ou IS NULL
