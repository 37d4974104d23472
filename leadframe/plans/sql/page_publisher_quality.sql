-- Publishers with at least ten pings, best score first, first 100.
WITH base AS (
WITH cat AS (SELECT campaign, vertical FROM category_mappings WHERE enabled),
a AS (
  SELECT p.publisher_id, coalesce(c.vertical, 'unknown') AS vertical,
         count(*) AS total_pings,
         count(*) FILTER (WHERE r.bid_amount IS NOT NULL) AS total_bids,
         count(*) FILTER (WHERE r.won) AS total_wins,
         count(*) FILTER (WHERE p.is_duplicate) AS total_duplicates,
         CAST(sum(r.bid_amount) AS DOUBLE) / count(r.bid_amount) AS avg_bid_amount,
         CAST(sum(r.bid_amount) AS DOUBLE) AS total_revenue,
         avg(r.response_time_ms) AS avg_response_ms,
         min(p.created_at) AS first_ping_at, max(p.created_at) AS last_ping_at
  FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id LEFT JOIN cat c ON c.campaign = p.campaign
  WHERE p.publisher_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, total_bids / total_pings AS b, total_wins / total_pings AS w, total_duplicates / total_pings AS d,
             least(100.0, 40 * (total_bids / total_pings) + 40 * (total_wins / total_pings)
                          + 20 * (1 - total_duplicates / total_pings)) AS q FROM a)
SELECT publisher_id, vertical, total_pings, total_bids, total_wins, total_duplicates, avg_bid_amount, total_revenue,
       avg_response_ms, first_ping_at, last_ping_at,
       round(b, 4) AS bid_rate, round(w, 4) AS win_rate, round(d, 4) AS dup_rate, round(q, 2) AS quality_score,
       CASE WHEN q >= 80 THEN 'platinum' WHEN q >= 60 THEN 'gold' WHEN q >= 40 THEN 'silver' ELSE 'bronze' END AS tier
FROM s
)
SELECT publisher_id, vertical, total_pings, quality_score, tier FROM base WHERE total_pings >= 10
ORDER BY quality_score DESC, publisher_id, vertical LIMIT 100
