WITH top AS (
    SELECT p.id AS requested_id FROM patron p LEFT JOIN circulation c ON c.usr = p.id
    GROUP BY p.id ORDER BY count(c.id) DESC, p.id LIMIT 10
)
SELECT requested_id, p.* FROM top LEFT JOIN {{patron_descriptions}} p ON p.patronid = requested_id
