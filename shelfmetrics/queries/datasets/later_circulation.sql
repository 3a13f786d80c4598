-- The table after all edits in the feed, with the change_id of each row's version.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS change_id FROM main.circulation
    UNION ALL BY NAME
    SELECT circ_id AS id, usr, target_copy, circ_lib, xact_start, xact_finish, due_date, checkin_time,
           change_id
    FROM source_change
    WHERE table_name = 'circulation' AND columns(['circ_id', 'target_copy', 'circ_lib']) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
