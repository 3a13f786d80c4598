-- The table after all edits in the feed, with the change_id of each row's version.
SELECT * FROM (
    SELECT *, NULL::BIGINT AS change_id FROM main.patron
    UNION ALL BY NAME
    SELECT patron_id AS id, home_ou, expire_date, create_date, last_update_time, barred, deleted, active,
           change_id
    FROM source_change
    WHERE table_name = 'patron' AND columns(['patron_id', 'home_ou', 'barred', 'deleted', 'active']) IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
