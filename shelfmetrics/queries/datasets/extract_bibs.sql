SELECT * FROM {{bib_descriptions}} WHERE id IN (SELECT id FROM {{full_run_ids}} WHERE dataset = 'bibs')
