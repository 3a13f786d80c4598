WITH RECURSIVE climb (descendant, ancestor, parent, seen) AS (
    SELECT id, id, parent_ou, [id] FROM org_unit
    UNION ALL
    SELECT c.descendant, o.id, o.parent_ou, list_append(c.seen, o.id)
    FROM climb c JOIN org_unit o ON o.id = c.parent
    WHERE NOT list_contains(c.seen, o.id)
)
SELECT ancestor, descendant, (len(seen) - 1)::INTEGER AS distance FROM climb
