-- Seven-day dashboard summary over ping x responses.
WITH j AS (SELECT p.is_duplicate, r.id AS rid, r.bid_amount, r.won, r.response_time_ms
           FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id
           WHERE p.created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY),
a AS (SELECT count(*) AS total_pings, count(*) FILTER (WHERE is_duplicate) AS duplicates,
             count(*) FILTER (WHERE rid IS NOT NULL) AS with_response,
             count(*) FILTER (WHERE bid_amount IS NOT NULL) AS total_bids, count(*) FILTER (WHERE won) AS total_won,
             avg(response_time_ms) AS am, min(response_time_ms) AS min_response_ms,
             max(response_time_ms) AS max_response_ms,
             CAST(sum(bid_amount) AS DOUBLE) / count(bid_amount) AS ab, max(bid_amount) AS max_bid FROM j)
SELECT total_pings, duplicates, with_response, total_bids, total_won, round(am, 1) AS avg_response_ms,
       min_response_ms, max_response_ms, round(ab, 4) AS avg_bid, max_bid,
       CASE WHEN total_pings > 0 THEN round(100.0 * total_bids / total_pings, 1) ELSE 0 END AS bid_rate,
       CASE WHEN total_bids > 0 THEN round(100.0 * total_won / total_bids, 1) ELSE 0 END AS win_rate,
       CASE WHEN total_pings > 0 THEN round(100.0 * duplicates / total_pings, 1) ELSE 0 END AS duplicate_rate
FROM a
