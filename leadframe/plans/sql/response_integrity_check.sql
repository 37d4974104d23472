WITH r AS (SELECT ping_id, count(*) AS n FROM bid_responses GROUP BY ping_id),
m AS (SELECT ping_id, count(*) AS n FROM mid_term WHERE ping_id IS NOT NULL GROUP BY ping_id)
SELECT p.id, coalesce(r.n, 0) AS responses, coalesce(m.n, 0) AS stored
FROM pings p LEFT JOIN r ON r.ping_id = p.id LEFT JOIN m ON m.ping_id = p.id
WHERE coalesce(r.n, 0) > 1 OR coalesce(m.n, 0) > 1
