WITH seen AS (
  SELECT publisher_id, CAST(created_at AS DATE) AS day
  FROM pings WHERE publisher_id IS NOT NULL AND created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
), days AS (
  SELECT publisher_id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), TIMESTAMP '2024-05-31', INTERVAL 1 DAY)) AS DATE) AS stat_date
  FROM seen GROUP BY publisher_id
), counted AS (
  SELECT d.publisher_id, d.stat_date, count(s.day) AS pings
  FROM days d LEFT JOIN seen s ON s.publisher_id = d.publisher_id AND s.day = d.stat_date
  GROUP BY ALL
), compared AS (
  SELECT t.publisher_id, t.stat_date, t.pings, avg(b.pings) AS expected, stddev_samp(b.pings) AS spread
  FROM counted t JOIN counted b ON b.publisher_id = t.publisher_id
    AND b.stat_date BETWEEN t.stat_date - 28 AND t.stat_date - 1
  GROUP BY ALL HAVING count(*) = 28
)
SELECT publisher_id, stat_date, pings, expected, spread,
  CASE WHEN pings < expected - 3 * spread THEN 'low' WHEN pings > expected + 3 * spread THEN 'high' END AS alert
FROM compared
