SELECT count(*) FILTER (WHERE ms < 10) AS under_10ms, count(*) FILTER (WHERE ms BETWEEN 10 AND 24) AS ms_10_24,
       count(*) FILTER (WHERE ms BETWEEN 25 AND 44) AS ms_25_44, count(*) FILTER (WHERE ms >= 45) AS ms_45_plus
FROM (SELECT r.response_time_ms AS ms FROM bid_responses r
      WHERE r.response_time_ms IS NOT NULL AND r.ping_id IN (
        SELECT id FROM pings WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY))
