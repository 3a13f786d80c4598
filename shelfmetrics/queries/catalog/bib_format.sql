SELECT id, coalesce(attrs['icon_format'], 'unknown') AS mat_type FROM bib_record
