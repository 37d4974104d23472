-- Per stored zip: counts by vertical, busiest hour and weekday, SMS response rate of phones seen with the zip.
WITH m AS (SELECT zip, vertical, created_at FROM mid_term WHERE zip IS NOT NULL),
vc AS (SELECT zip, map(list(vertical ORDER BY vertical), list(n ORDER BY vertical)) AS vertical_counts
       FROM (SELECT zip, vertical, count(*) AS n FROM m GROUP BY zip, vertical) GROUP BY zip),
bh AS (SELECT zip, h AS best_hour FROM (
         SELECT zip, h, row_number() OVER (PARTITION BY zip ORDER BY n DESC, h) AS rn
         FROM (SELECT zip, CAST(hour(created_at) AS INTEGER) AS h, count(*) AS n FROM m GROUP BY 1, 2)) WHERE rn = 1),
bd AS (SELECT zip, d AS best_weekday FROM (
         SELECT zip, d, row_number() OVER (PARTITION BY zip ORDER BY n DESC, d) AS rn
         FROM (SELECT zip, CAST(dayofweek(created_at) + 1 AS INTEGER) AS d, count(*) AS n FROM m GROUP BY 1, 2))
       WHERE rn = 1),
msg AS (SELECT phone, count(*) AS n_all, count(*) FILTER (WHERE status = 'responded') AS n_resp
        FROM messages WHERE channel = 'sms' GROUP BY phone),
pz AS (SELECT DISTINCT phone, zip FROM pings WHERE zip IS NOT NULL),
zr AS (SELECT pz.zip, sum(n_all) AS n_all, sum(n_resp) AS n_resp FROM pz JOIN msg USING (phone) GROUP BY pz.zip)
SELECT vc.zip, vc.vertical_counts, bh.best_hour, bd.best_weekday,
       CASE WHEN zr.n_all > 0 THEN round(zr.n_resp / zr.n_all, 4) END AS sms_response_rate
FROM vc JOIN bh USING (zip) JOIN bd USING (zip) LEFT JOIN zr USING (zip)
