WITH items AS {{placed_items}}
SELECT h.id AS hold_id, h.hold_type,
       CASE h.hold_type
           WHEN 'T' THEN h.target
           WHEN 'C' THEN (SELECT min(bibid) FROM items WHERE copyid = h.target)
           WHEN 'V' THEN (SELECT min(bibid) FROM items WHERE volume_id = h.target)
           WHEN 'P' THEN (SELECT min(bibid) FROM items WHERE part_id = h.target)
           WHEN 'M' THEN (SELECT min(master_record) FROM metarecord_map WHERE metarecord = h.target)
           ELSE -1
       END AS bibid
FROM hold_request h
