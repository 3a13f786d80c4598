SELECT h.id AS hold_id, copyid, barcode, bibid, isbn, upc, call_number, status, circ_count,
       publication_date, publisher
FROM hold_request h
LEFT JOIN {{item_dimensions}} i ON i.copyid = h.target
LEFT JOIN {{bib_publication_years}} y ON y.id = i.bibid
LEFT JOIN {{bib_publishers}} p ON p.id = i.bibid
WHERE h.hold_type = 'C'
