SELECT * FROM {{item_dimensions}} WHERE copyid IN (SELECT id FROM {{full_run_ids}} WHERE dataset = 'items')
