SELECT id, replace(title[:100], chr(9), '') AS title, replace(author[:50], chr(9), '') AS author
FROM bib_record
