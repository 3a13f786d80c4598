WITH items AS (SELECT * FROM {{placed_items}} WHERE live),
systems AS {{unit_systems}},
candidates (hold_type, target, copyid) AS (
    SELECT 'T', bibid, copyid FROM items
    UNION SELECT 'V', volume_id, copyid FROM items
    UNION SELECT 'C', copyid, copyid FROM items
    UNION SELECT 'P', part, copyid FROM items JOIN item_part_map ON target_copy = copyid
    UNION SELECT 'M', metarecord, copyid FROM items JOIN metarecord_map ON source = bibid
)
SELECT h.id AS hold_id, h.hold_type, h.pickup_lib, count(copyid) AS items,
       count(*) FILTER (shelved.system_id = pickup.system_id) AS system_items,
       count(*) FILTER (i.circ_lib = h.pickup_lib AND s.label = 'Available') AS shelf_items
FROM {{open_holds}} h
LEFT JOIN candidates USING (hold_type, target)
LEFT JOIN items i USING (copyid)
LEFT JOIN code_label s ON s.kind = 'status' AND s.id = i.status
LEFT JOIN systems shelved ON shelved.unit = i.circ_lib
LEFT JOIN systems pickup ON pickup.unit = h.pickup_lib
GROUP BY ALL
