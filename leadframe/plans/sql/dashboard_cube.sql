-- The dashboard summary for every period and every choice of campaign and publisher.
WITH periods AS (SELECT * FROM (VALUES ('today', 1), ('7d', 7), ('30d', 30), ('all', 1000000)) t(period, days)),
j AS (SELECT period, p.campaign, p.publisher_id, p.is_duplicate, r.bid_amount, r.won, r.response_time_ms
      FROM periods JOIN pings p ON days = 1000000 OR p.created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - to_hours(24 * days)
      LEFT JOIN bid_responses r ON r.ping_id = p.id),
g AS (SELECT period, campaign, publisher_id, grouping(campaign) AS gc, grouping(publisher_id) AS gp,
             count(*) AS total_pings, count(*) FILTER (WHERE is_duplicate) AS duplicates, count(bid_amount) AS total_bids,
             count(*) FILTER (WHERE won) AS total_won, avg(response_time_ms) AS avg_response_ms,
             CAST(sum(bid_amount) AS DOUBLE) / nullif(count(bid_amount), 0) AS avg_bid, max(bid_amount) AS max_bid
      FROM j GROUP BY GROUPING SETS ((period), (period, campaign), (period, publisher_id), (period, campaign, publisher_id))),
cube AS (SELECT * FROM g WHERE (gc = 1 OR campaign IS NOT NULL) AND (gp = 1 OR publisher_id IS NOT NULL)
         UNION ALL
         SELECT period, NULL, NULL, 1, 1, 0, 0, 0, 0, NULL, NULL, NULL FROM periods
         WHERE period NOT IN (SELECT period FROM j))
SELECT period, CASE WHEN gc = 0 AND gp = 0 THEN 'both' WHEN gc = 0 THEN 'campaign' WHEN gp = 0 THEN 'publisher' ELSE 'none' END AS filter_by,
       campaign, publisher_id, total_pings, duplicates, total_bids, total_won, avg_response_ms, avg_bid, max_bid,
       CASE WHEN total_pings > 0 THEN round(100.0 * total_bids / total_pings, 1) ELSE 0 END AS bid_rate,
       CASE WHEN total_bids > 0 THEN round(100.0 * total_won / total_bids, 1) ELSE 0 END AS win_rate
FROM cube
