SELECT source AS bibid, min(metarecord) AS metarecord FROM metarecord_map GROUP BY source
