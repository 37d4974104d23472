WITH a AS (
  SELECT p.campaign, count(*) AS total_pings, count(*) FILTER (WHERE r.bid_amount IS NOT NULL) AS bids,
         count(*) FILTER (WHERE r.won) AS won, avg(r.response_time_ms) AS avg_response_ms,
         CAST(sum(r.bid_amount) AS DOUBLE) / count(r.bid_amount) AS avg_bid_amount, max(p.created_at) AS last_ping_at
  FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id
  WHERE p.created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY
  GROUP BY p.campaign)
SELECT *, CASE WHEN total_pings > 0 THEN round(100.0 * bids / total_pings, 1) ELSE 0 END AS bid_rate,
          CASE WHEN bids > 0 THEN round(100.0 * won / bids, 1) ELSE 0 END AS win_rate
FROM a
