WITH r AS (SELECT phone, channel, CAST(hour(responded_at) AS INTEGER) AS h, CAST(dayofweek(responded_at) + 1 AS INTEGER) AS d
           FROM messages WHERE status = 'responded' AND responded_at IS NOT NULL),
s AS (SELECT phone, count(*) AS samples FROM r GROUP BY phone),
ch AS (SELECT phone, channel FROM (SELECT phone, channel, row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, channel) AS rn
                                   FROM r GROUP BY phone, channel) WHERE rn = 1),
hh AS (SELECT phone, h, n FROM (SELECT phone, h, count(*) AS n, row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, h) AS rn
                                FROM r GROUP BY phone, h) WHERE rn = 1),
dd AS (SELECT phone, d FROM (SELECT phone, d, row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, d) AS rn
                             FROM r GROUP BY phone, d) WHERE rn = 1)
SELECT s.phone, ch.channel AS best_channel, hh.h AS best_hour, dd.d AS best_weekday, s.samples,
       round(hh.n / s.samples, 4) AS confidence
FROM s JOIN ch USING (phone) JOIN hh USING (phone) JOIN dd USING (phone)
