-- The five datasets, with the first line of their files.
SELECT dataset, replace(names, ' ', chr(9)) AS header
FROM (VALUES
    ('bibs', 'id isbn upc mat_type title author publication_date publisher'),
    ('items', 'copyid barcode bibid isbn upc collection_code mat_type branch_location owning_branch '
        || 'call_number shelf_location create_date status last_checkout last_checkin_date due_date '
        || 'ytd_circ_count circ_count'),
    ('circs', 'copyid barcode bibid checkout_date checkout_branch patron_id due_date checkin_date'),
    ('patrons', 'patronid exiration_date patron_branch patron_status patron_circ_ytd '
        || 'patron_prev_year_circ_count patron_circ_count patron_last_active patron_last_checkout_date '
        || 'patron_create_date street1 street2 city state zip'),
    ('holds', 'bibid branch current_request_count report_time')
) AS layouts (dataset, names)
