-- Every item whose volume exists, with the volume's columns.
SELECT i.id AS copyid, i.barcode, i.location, i.circ_lib, i.circ_modifier, i.status, i.create_date, i.part_id,
       i.edit_date AS item_edited, i.deleted AS item_deleted, v.id AS volume_id, v.record AS bibid,
       v.owning_lib, v.prefix, v.suffix, v.edit_date AS volume_edited, v.deleted AS volume_deleted,
       NOT i.deleted AND NOT v.deleted AS live
FROM item_copy i JOIN bib_volume v ON v.id = i.call_number
