-- The units of the standard scope.
SELECT DISTINCT c.descendant AS unit
FROM {{org_closure}} c JOIN org_unit o ON o.id = c.ancestor
WHERE lower(o.shortname) IN ('arven', 'bolta', 'cirmo-02')
