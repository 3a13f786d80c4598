WITH works AS (
    SELECT m.metarecord, min(m.master_record) AS lead_record, count(DISTINCT m.source) AS editions,
           count(DISTINCT i.copyid) FILTER (i.live) AS live_items, count(DISTINCT c.id) AS loans,
           count(DISTINCT c.usr) AS borrowers, max(c.xact_start) AS last_checkout
    FROM metarecord_map m
    LEFT JOIN {{placed_items}} i ON i.bibid = m.source
    LEFT JOIN circulation c ON c.target_copy = i.copyid
    GROUP BY ALL
)
SELECT metarecord, b.title, editions, live_items, loans, borrowers, last_checkout
FROM works w LEFT JOIN bib_record b ON b.id = w.lead_record
