SELECT dataset, records, 0::BIGINT AS missing_files, 0::BIGINT AS damaged_files, 0::BIGINT AS unlisted_files,
       true AS sound
FROM {{export_first_run}}
