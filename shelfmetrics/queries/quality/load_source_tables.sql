WITH cells (table_name, column_name, cell) AS (
    SELECT 'org_unit', * FROM (SELECT columns(*)::VARCHAR FROM org_unit)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'code_label', * FROM (SELECT columns(*)::VARCHAR FROM code_label)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'bib_record', * FROM (SELECT columns(*)::VARCHAR FROM bib_record)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'bib_field', * FROM (SELECT columns(*)::VARCHAR FROM bib_field)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'metarecord_map', * FROM (SELECT columns(*)::VARCHAR FROM metarecord_map)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'bib_volume', * FROM (SELECT columns(*)::VARCHAR FROM bib_volume)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'item_copy', * FROM (SELECT columns(*)::VARCHAR FROM item_copy)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'circulation', * FROM (SELECT columns(*)::VARCHAR FROM circulation)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'hold_request', * FROM (SELECT columns(*)::VARCHAR FROM hold_request)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'patron', * FROM (SELECT columns(*)::VARCHAR FROM patron)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'patron_activity', * FROM (SELECT columns(*)::VARCHAR FROM patron_activity)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
    UNION ALL
    SELECT 'patron_address', * FROM (SELECT columns(*)::VARCHAR FROM patron_address)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = CASE column_name WHEN 'summary_isbn' THEN '[]' WHEN 'attrs' THEN '{}' ELSE '' END)
           AS empty_count
FROM cells GROUP BY ALL
