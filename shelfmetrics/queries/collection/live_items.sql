SELECT copyid, barcode, volume_id, bibid, owning_lib, circ_lib FROM {{placed_items}} WHERE live
