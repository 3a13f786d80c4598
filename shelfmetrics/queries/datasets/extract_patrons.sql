SELECT * FROM {{patron_descriptions}}
WHERE patronid IN (SELECT id FROM {{full_run_ids}} WHERE dataset = 'patrons')
