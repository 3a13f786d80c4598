WITH used (link, target, id) AS (
    SELECT 'org_unit.parent_ou', 'unit', parent_ou FROM org_unit
    UNION ALL SELECT 'bib_volume.owning_lib', 'unit', owning_lib FROM bib_volume
    UNION ALL SELECT 'item_copy.circ_lib', 'unit', circ_lib FROM item_copy
    UNION ALL SELECT 'circulation.circ_lib', 'unit', circ_lib FROM circulation
    UNION ALL SELECT 'hold_request.pickup_lib', 'unit', pickup_lib FROM hold_request
    UNION ALL SELECT 'patron.home_ou', 'unit', home_ou FROM patron
    UNION ALL SELECT 'bib_field.record', 'bib', record FROM bib_field
    UNION ALL SELECT 'bib_volume.record', 'bib', record FROM bib_volume
    UNION ALL SELECT 'metarecord_map.source', 'bib', source FROM metarecord_map
    UNION ALL SELECT 'metarecord_map.master_record', 'bib', master_record FROM metarecord_map
    UNION ALL SELECT 'item_copy.call_number', 'volume', call_number FROM item_copy
    UNION ALL SELECT 'circulation.target_copy', 'item', target_copy FROM circulation
    UNION ALL SELECT 'circulation.usr', 'patron', usr FROM circulation
    UNION ALL SELECT 'patron_activity.usr', 'patron', usr FROM patron_activity
    UNION ALL SELECT 'patron_address.usr', 'patron', usr FROM patron_address
    UNION ALL SELECT 'bib_volume.prefix', 'code prefix', prefix FROM bib_volume
    UNION ALL SELECT 'bib_volume.suffix', 'code suffix', suffix FROM bib_volume
    UNION ALL SELECT 'item_copy.location', 'code location', location FROM item_copy
    UNION ALL SELECT 'item_copy.status', 'code status', status FROM item_copy
),
known (target, id) AS (
    SELECT 'unit', id FROM org_unit
    UNION ALL SELECT 'bib', id FROM bib_record
    UNION ALL SELECT 'volume', id FROM bib_volume
    UNION ALL SELECT 'item', id FROM item_copy
    UNION ALL SELECT 'patron', id FROM patron
    UNION ALL SELECT 'code ' || kind, id FROM code_label
)
SELECT link, count(*) AS row_count, count(*) - count(u.id) AS null_rows,
       count(u.id) FILTER (k.id IS NULL) AS dangling_rows,
       count(DISTINCT u.id) FILTER (k.id IS NULL) AS dangling_keys
FROM used u LEFT JOIN known k ON k.target = u.target AND k.id = u.id
GROUP BY link
