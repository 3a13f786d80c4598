-- The loans of known items, with the item's title and owner.
SELECT c.*, i.barcode, i.bibid, i.owning_lib, i.live
FROM circulation c JOIN {{placed_items}} i ON i.copyid = c.target_copy
