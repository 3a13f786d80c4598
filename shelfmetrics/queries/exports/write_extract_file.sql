WITH records AS (
    SELECT 'patrons' AS dataset, patronid AS id, [unpack(columns(*)::VARCHAR)] AS fields
    FROM {{extract_patrons}}
)
SELECT row_number() OVER (ORDER BY id) AS line_no, line FROM {{delivered_lines}}
UNION ALL
SELECT 0, header FROM {{dataset_headers}} WHERE dataset = 'patrons'
