-- The exported columns of every live item whose branches and codes are known.
SELECT copyid, barcode, bibid, isbn, upc, l.label AS collection_code, circ_modifier AS mat_type,
       shelved.shortname AS branch_location, owning.shortname AS owning_branch, c.call_number,
       l.label AS shelf_location, create_date, s.label AS status,
       last_checkout, last_checkin_date, due_date, ytd_circ_count, circ_count
FROM {{placed_items}} i
JOIN {{item_usage}} USING (copyid)
JOIN {{call_number_labels}} c ON c.id = i.volume_id
JOIN org_unit shelved ON shelved.id = i.circ_lib
JOIN org_unit owning ON owning.id = i.owning_lib
JOIN code_label s ON s.kind = 'status' AND s.id = i.status
LEFT JOIN code_label l ON l.kind = 'location' AND l.id = i.location
LEFT JOIN {{bib_isbns}} isbns ON isbns.id = i.bibid
LEFT JOIN {{bib_upcs}} upcs ON upcs.id = i.bibid
WHERE live
