SELECT 'pings' AS tbl, id AS row_id,
       CASE WHEN created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY THEN NULL ELSE raw_payload END AS payload
FROM pings
UNION ALL
SELECT 'bid_responses', id,
       CASE WHEN created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY THEN NULL ELSE raw_response END
FROM bid_responses
