-- DuckDB has no XML parser. This grammar covers records made of MARC's own elements, without
-- comments or CDATA; the tests check all other XML against a real parser.
SELECT id, xml
FROM (SELECT id, regexp_replace(marc, '(</?)\w+:', '\1', 'g') AS xml FROM bib_record)
WHERE NOT contains(regexp_replace(xml, '&(amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);', '', 'g'), '&')
  AND regexp_full_match(
      xml,
      '(<\?xml[^<>]*>)?\s*<record[^<>]*>\s*(('
      || '<leader>[^<]*</leader>|<controlfield[^<>]*>[^<]*</controlfield>|<datafield[^<>]*/>|'
      || '<datafield[^<>]*>(\s*<subfield[^<>]*(/>|>[^<]*</subfield>))*\s*</datafield>'
      || ')\s*)*</record>\s*'
  )
