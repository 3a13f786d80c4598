-- The bracketed list of each id in an enclosing "texts (id, place, value)" table.
SELECT id, '["' || string_agg(normalized, '","' ORDER BY place) || '"]' AS rendered
FROM texts JOIN {{comparison_forms}} USING (value)
GROUP BY id
