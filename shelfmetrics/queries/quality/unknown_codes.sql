-- Items and loans with a branch or code that cannot be looked up.
WITH items AS {{placed_items}},
codes AS (
    SELECT copyid, unnest(['status', 'prefix', 'suffix']) AS kind, unnest([status, prefix, suffix]) AS id
    FROM items
)
SELECT 'items' AS dataset, copyid AS id, 'unknown_' || kind AS reason
FROM codes ANTI JOIN code_label USING (kind, id)
UNION ALL
SELECT 'items', copyid, 'unknown_branch' FROM items WHERE circ_lib NOT IN (SELECT id FROM org_unit)
UNION ALL
SELECT 'circs', id, 'unknown_branch' FROM circulation WHERE circ_lib NOT IN (SELECT id FROM org_unit)
