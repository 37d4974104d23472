SELECT id, phone, ping_id, campaign, channel, source, occurred_at
FROM outcome_events
WHERE outcome_type = 'sms_sent' AND vertical = 'auto'
  AND occurred_at BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-05-31 00:00:00'
ORDER BY occurred_at DESC, id DESC
LIMIT 200 OFFSET 10
