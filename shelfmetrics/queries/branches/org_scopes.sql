WITH lists (list_no, names) AS (
    VALUES (1, ['arven', 'bolta', 'cirmo-02']), (2, ['arven', 'arven-02']), (3, ['network']),
           (4, ['dunekannex', 'nosuch']), (5, ['depot', 'bolta-03'])
),
scopes AS (SELECT *, unnest([false, true]) AS include_descendants FROM lists),
below AS (SELECT lower(o.shortname) AS name, c.* FROM {{org_closure}} c JOIN org_unit o ON o.id = c.ancestor),
members AS (
    SELECT DISTINCT list_no, include_descendants, b.descendant::VARCHAR AS unit
    FROM scopes s LEFT JOIN below b ON list_contains(s.names, b.name) AND (include_descendants OR distance = 0)
)
SELECT list_no, include_descendants, count(unit) AS units,
       'library_' || coalesce(string_agg(unit, ',' ORDER BY unit), '-1') AS state_key
FROM members GROUP BY ALL
