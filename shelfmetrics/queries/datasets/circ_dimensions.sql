SELECT c.id AS circ_id, target_copy AS copyid, barcode, bibid, xact_start AS checkout_date,
       o.shortname AS checkout_branch, p.id AS patron_id, due_date, checkin_time AS checkin_date
FROM {{title_loans}} c JOIN org_unit o ON o.id = c.circ_lib LEFT JOIN patron p ON p.id = c.usr
WHERE live
