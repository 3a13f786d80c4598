SELECT bibid, system_id,
       count(*) FILTER (hold_type = 'T') AS title_holds,
       count(*) FILTER (hold_type = 'V') AS volume_holds,
       count(*) FILTER (hold_type = 'C') AS copy_holds,
       count(*) FILTER (hold_type = 'P') AS part_holds,
       count(*) FILTER (hold_type = 'M') AS metarecord_holds,
       count(*) AS current_request_count
FROM {{counted_holds}} GROUP BY ALL
