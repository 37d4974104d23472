WITH latest AS (
  SELECT phone, id AS mts_id, campaign FROM mid_term
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY created_at DESC, id DESC) = 1
), rates AS (
  SELECT campaign, channel, count(*) FILTER (WHERE status = 'responded') / count(*) AS response_rate
  FROM messages WHERE direction = 'outbound' AND sent_at IS NOT NULL
  GROUP BY campaign, channel
), held AS (
  SELECT phone FROM dnc_list WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION
  SELECT phone FROM list_contacts WHERE enroll_status = 'opted_out'
), texted AS (
  SELECT DISTINCT phone FROM contact_history
  WHERE contact_type = 'sms' AND contacted_at >= TIMESTAMPTZ '2024-05-02 00:00:00+00'
), steps AS (
  SELECT l.phone, l.mts_id, l.campaign, r.channel, r.response_rate,
    row_number() OVER (PARTITION BY l.phone ORDER BY r.response_rate DESC, r.channel) AS step_number
  FROM latest l JOIN rates r ON r.campaign = l.campaign
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.phone = l.phone)
    AND NOT (r.channel = 'sms' AND EXISTS (SELECT 1 FROM texted t WHERE t.phone = l.phone))
)
SELECT phone, CAST(step_number AS INTEGER) AS step_number, mts_id, campaign, channel,
  CASE WHEN channel = 'call' THEN 'ringba_direct' ELSE 'campaignkit_trigger' END AS action, response_rate
FROM steps
UNION ALL
SELECT l.phone, 1, l.mts_id, l.campaign, NULL, 'hold', NULL
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.phone = l.phone)
