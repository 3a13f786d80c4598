WITH held AS (
    SELECT system_id, list(DISTINCT bibid) AS titles
    FROM {{placed_items}} i JOIN {{unit_systems}} s ON s.unit = i.owning_lib
    WHERE live GROUP BY ALL
)
SELECT a.system_id AS system_a, b.system_id AS system_b, len(a.titles) AS titles_a, len(b.titles) AS titles_b,
       len(list_intersect(a.titles, b.titles)) AS shared_titles,
       shared_titles / list_unique(a.titles || b.titles) AS jaccard
FROM held a JOIN held b ON a.system_id < b.system_id
