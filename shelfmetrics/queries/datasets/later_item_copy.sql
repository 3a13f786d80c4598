-- The table after all edits in the feed, with the change_id of each row's version.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS change_id FROM main.item_copy
    UNION ALL BY NAME
    SELECT copy_id AS id, barcode, call_number, location, circ_lib, circ_modifier, status, create_date, edit_date, deleted, part_id,
           change_id
    FROM source_change
    WHERE table_name = 'item_copy' AND columns(['copy_id', 'call_number', 'circ_lib', 'deleted']) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
