WITH titles AS (
    SELECT id, coalesce(attrs['icon_format'], 'unknown') AS mat_type, publication_date[3:6]::INTEGER AS issued
    FROM bib_record JOIN {{bib_publication_years}} USING (id)
),
decades AS (
    SELECT system_id, mat_type, if(issued <= 2025, issued // 10 * 10, -1) AS decade, count(*) AS item_count,
           count(DISTINCT bibid) AS titles, sum(ytd_circ_count)::BIGINT AS ytd_circ_count
    FROM {{placed_items}} i
    JOIN {{item_usage}} USING (copyid)
    JOIN titles t ON t.id = i.bibid
    JOIN {{unit_systems}} s ON s.unit = i.owning_lib
    WHERE live
    GROUP BY ALL
)
SELECT *, item_count / sum(item_count) OVER (PARTITION BY system_id, mat_type) AS item_share FROM decades
