WITH versions AS (
    SELECT id, status, circ_lib, location, deleted, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS changed_at
    FROM item_copy
    UNION
    SELECT copy_id, status, circ_lib, location, deleted, change_id, changed_at FROM source_change
    WHERE table_name = 'item_copy' AND columns(['copy_id', 'call_number', 'circ_lib', 'deleted']) IS NOT NULL
),
starts AS (
    SELECT *, [status, circ_lib, location, deleted::BIGINT] AS state FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT id AS copyid, row_number() OVER in_order AS period_no, status, circ_lib, location, deleted,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
