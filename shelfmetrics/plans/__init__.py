"""Jobs with side effects: export, archiving, watermarks, delivery, merges and SQL definitions."""
