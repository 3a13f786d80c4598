-- The line of each row of an enclosing "records (dataset, id, fields)" table.
SELECT dataset, id,
       array_to_string([translate(coalesce(field, ''), E'\t\r\n', '   ') FOR field IN fields], chr(9)) AS line
FROM records
