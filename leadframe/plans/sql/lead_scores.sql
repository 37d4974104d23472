-- Lead score: min(100, 60 * wins/pings + recency bonus), tier on the unrounded score.
WITH cat AS (SELECT campaign, vertical FROM category_mappings WHERE enabled),
a AS (SELECT p.phone, coalesce(c.vertical, 'unknown') AS vertical, count(*) AS total_pings,
             count(*) FILTER (WHERE r.won) AS total_wins, max(p.created_at) AS last_ping_at,
             CAST(sum(r.bid_amount) AS DOUBLE) / count(r.bid_amount) AS avg_bid
      FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id LEFT JOIN cat c ON c.campaign = p.campaign
      GROUP BY 1, 2),
d AS (SELECT *, (epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(last_ping_at)) / 1e6 / 86400.0 AS days,
             total_wins / total_pings AS wr FROM a),
e AS (SELECT *, CASE WHEN days <= 7 THEN 20 WHEN days <= 30 THEN 10 ELSE 0 END AS bonus FROM d),
f AS (SELECT *, least(100.0, 60 * wr + bonus) AS s FROM e)
SELECT phone, vertical, total_pings, total_wins, last_ping_at, avg_bid, CAST(bonus AS INTEGER) AS recency_bonus,
       round(wr, 4) AS factor_win_rate, round(days, 1) AS factor_days, round(s, 2) AS score,
       CASE WHEN s >= 70 THEN 'hot' WHEN s >= 40 THEN 'warm' WHEN s >= 20 THEN 'cold' ELSE 'dormant' END AS tier,
       'v1-simple' AS model_version
FROM f
