WITH d AS (SELECT id, CAST(created_at AS DATE) AS stat_date FROM pings),
r AS (SELECT d.stat_date, quantile_cont(b.response_time_ms, 0.95) AS p95_response_ms,
             count(*) FILTER (WHERE b.bid_status = 'error') AS total_errors
      FROM d LEFT JOIN bid_responses b ON b.ping_id = d.id GROUP BY d.stat_date),
t AS (SELECT d.stat_date,
             count(*) FILTER (WHERE flow = 'rtb') AS rtb, count(*) FILTER (WHERE flow = 'rtb' AND action = 'top_of_funnel') AS tof,
             count(*) FILTER (WHERE flow = 'sms') AS sms, count(*) FILTER (WHERE flow = 'sms' AND action = 'sms_suppressed') AS sup,
             count(*) FILTER (WHERE flow = 'sms' AND action = 'campaignkit_trigger') AS hit
      FROM sequence_triggers s JOIN d ON d.id = s.ping_id GROUP BY d.stat_date)
SELECT r.stat_date, r.p95_response_ms, r.total_errors,
       CASE WHEN t.rtb > 0 THEN round(t.tof / t.rtb, 4) END AS enrichment_rate,
       CASE WHEN t.sms > 0 THEN round(t.sup / t.sms, 4) END AS suppression_rate,
       CASE WHEN t.sms - t.sup > 0 THEN round(t.hit / (t.sms - t.sup), 4) END AS category_match_rate
FROM r LEFT JOIN t USING (stat_date)
