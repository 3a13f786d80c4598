-- The comparison form of each value of an enclosing "texts (value)" table. DuckDB has no NFKD, so
-- of the compatibility characters only full-width digits and the fi and fl ligatures are covered.
WITH plain AS (
    SELECT DISTINCT value,
           translate(lower(strip_accents(value)), 'øđðł０１２３４５６７８９''’[]', 'oddl0123456789') AS letters
    FROM texts
),
spelt AS (
    SELECT value,
           letters.replace('æ', 'ae').replace('œ', 'oe').replace('þ', 'th').replace('ß', 'ss')
                  .replace('ﬁ', 'fi').replace('ﬂ', 'fl') AS words
    FROM plain
)
SELECT value, trim(regexp_replace(words, '[^\pL\pN&+#@]+', ' ', 'g')) AS normalized FROM spelt
