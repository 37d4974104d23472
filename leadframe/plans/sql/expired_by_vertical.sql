SELECT v.vertical,
       count(m.id) FILTER (WHERE m.created_at + INTERVAL 180 DAY < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS expired,
       count(m.id) FILTER (WHERE NOT (m.created_at + INTERVAL 180 DAY < TIMESTAMPTZ '2024-06-01 00:00:00+00')) AS remaining
FROM (VALUES ('auto'), ('health'), ('medicare'), ('home')) v(vertical) LEFT JOIN mid_term m ON m.vertical = v.vertical
GROUP BY v.vertical
