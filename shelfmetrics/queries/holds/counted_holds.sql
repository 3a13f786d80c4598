-- Each open hold, once for every title that it counts for, with its system.
WITH items AS {{placed_items}},
homes AS (SELECT source AS bibid, min(metarecord) AS home FROM metarecord_map GROUP BY ALL),
targets (hold_type, target, bibid) AS (
    SELECT 'T', id, id FROM bib_record
    UNION SELECT 'V', id, record FROM bib_volume
    UNION SELECT 'C', copyid, bibid FROM items
    UNION SELECT 'P', part_id, bibid FROM items
    UNION SELECT 'M', b.metarecord, h.bibid
          FROM homes h JOIN metarecord_map a ON a.metarecord = h.home JOIN metarecord_map b USING (source)
)
SELECT h.id, hold_type, h.request_time, t.bibid, s.system_id
FROM {{open_holds}} h
JOIN targets t USING (hold_type, target)
JOIN {{unit_systems}} s ON s.unit = h.pickup_lib
