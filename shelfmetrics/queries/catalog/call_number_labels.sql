SELECT v.id,
       trim(regexp_replace(concat(p.label, ' ', v.label, ' ', s.label), '[\s\v]{2,}', ' ', 'g'), ' ')
           AS call_number
FROM bib_volume v
JOIN code_label p ON p.kind = 'prefix' AND p.id = v.prefix
JOIN code_label s ON s.kind = 'suffix' AND s.id = v.suffix
