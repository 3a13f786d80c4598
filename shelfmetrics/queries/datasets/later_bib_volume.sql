-- The table after all edits in the feed, with the change_id of each row's version.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS change_id FROM main.bib_volume
    UNION ALL BY NAME
    SELECT volume_id AS id, record, owning_lib, label, prefix, suffix, edit_date, deleted,
           change_id
    FROM source_change
    WHERE table_name = 'bib_volume' AND columns(['volume_id', 'record', 'owning_lib', 'deleted']) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
