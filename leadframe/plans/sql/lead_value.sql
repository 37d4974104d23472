-- Smoothed conversion probability and expected value per (phone, vertical).
WITH cat AS (SELECT campaign, vertical FROM category_mappings WHERE enabled),
a AS (SELECT p.phone, coalesce(c.vertical, 'unknown') AS vertical, count(*) AS n,
             count(*) FILTER (WHERE r.won) AS w, CAST(sum(r.bid_amount) AS DOUBLE) / count(r.bid_amount) AS avg_bid
      FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id LEFT JOIN cat c ON c.campaign = p.campaign
      GROUP BY 1, 2)
SELECT phone, vertical, round((w + 1) / (n + 2), 4) AS conversion_prob,
       round((w + 1) / (n + 2) * avg_bid, 2) AS estimated_value
FROM a
