WITH areas AS (
    SELECT home_ou, if(regexp_matches(zip, '^ *[0-9]{5}'), ltrim(zip, ' ')[:5], 'unknown') AS zip5,
           count(*) AS patrons, count(*) FILTER (patron_circ_ytd > 0) AS ytd_borrowers,
           sum(patron_circ_ytd)::BIGINT AS ytd_loans
    FROM patron p
    JOIN {{patron_circ_counts}} c ON c.patronid = p.id
    LEFT JOIN {{latest_address}} a ON a.patronid = p.id
    WHERE NOT deleted
    GROUP BY ALL
)
SELECT *, patrons / sum(patrons) OVER (PARTITION BY home_ou) AS branch_share FROM areas
