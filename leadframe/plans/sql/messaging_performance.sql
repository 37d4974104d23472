WITH a AS (
  SELECT channel, vertical, campaign, count(*) FILTER (WHERE sent_at IS NOT NULL) AS sent,
         count(*) FILTER (WHERE status IN ('delivered', 'responded', 'opted_out')) AS delivered,
         count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'responded') AS responses,
         count(*) FILTER (WHERE status = 'opted_out') AS opt_outs,
         avg((epoch_us(responded_at) - epoch_us(sent_at)) / 3600e6)
           FILTER (WHERE responded_at IS NOT NULL AND sent_at IS NOT NULL) AS avg_response_hours
  FROM messages WHERE direction = 'outbound' GROUP BY 1, 2, 3)
SELECT channel, vertical, campaign, sent, delivered, failed, responses, opt_outs,
       CASE WHEN sent > 0 THEN round(delivered / sent, 4) END AS delivery_rate,
       CASE WHEN delivered > 0 THEN round(responses / delivered, 4) END AS response_rate, avg_response_hours
FROM a
