WITH borrowed AS (SELECT DISTINCT usr, bibid FROM {{title_loans}}),
pairs AS (
    SELECT a.bibid, b.bibid AS other_bibid, count(*) AS shared_borrowers
    FROM borrowed a JOIN borrowed b ON a.usr = b.usr AND a.bibid != b.bibid
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT bibid,
       row_number() OVER (PARTITION BY bibid ORDER BY shared_borrowers DESC, other_bibid)::INTEGER AS place,
       other_bibid, shared_borrowers
FROM pairs QUALIFY place <= 5
