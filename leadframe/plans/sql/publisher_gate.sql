WITH g AS (SELECT publisher_id, arg_min(enabled, rtb_id) AS enabled FROM publisher_rtb_mappings
           WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
SELECT p.id, p.publisher_id, CASE WHEN p.publisher_id IS NULL OR g.publisher_id IS NULL THEN true
                                  ELSE coalesce(g.enabled, true) END AS gate_pass
FROM pings p LEFT JOIN g ON g.publisher_id = p.publisher_id
