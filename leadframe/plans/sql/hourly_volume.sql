SELECT CAST(p.created_at AS DATE) AS day, CAST(hour(p.created_at) AS INTEGER) AS hour, count(*) AS pings,
       count(*) FILTER (WHERE r.bid_amount IS NOT NULL) AS bids, avg(r.response_time_ms) AS avg_ms
FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id
WHERE p.created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2
