WITH theirs AS (
  SELECT c.id,
    count(*) FILTER (WHERE m.direction = 'outbound' AND m.sent_at IS NOT NULL) AS sent,
    count(*) FILTER (WHERE m.direction = 'outbound' AND m.status = 'responded') AS responded,
    max(m.sent_at) FILTER (WHERE m.direction = 'outbound') AS last_sent,
    count(*) FILTER (WHERE m.status = 'opted_out') > 0 AS stopped,
    min(m.responded_at) FILTER (WHERE m.status = 'opted_out') AS stopped_at
  FROM list_contacts c JOIN messages m ON m.phone = c.phone AND m.list_id = c.list_id
  GROUP BY c.id
)
SELECT c.id, c.phone, c.list_id,
  CASE WHEN t.stopped THEN 'opted_out' ELSE c.enroll_status END AS enroll_status,
  CAST(coalesce(t.sent, c.message_count) AS INTEGER) AS message_count,
  CAST(coalesce(t.responded, c.response_count) AS INTEGER) AS response_count,
  coalesce(t.last_sent, c.last_message_at) AS last_message_at,
  CASE WHEN t.stopped THEN least(c.opted_out_at, t.stopped_at) ELSE c.opted_out_at END AS opted_out_at
FROM list_contacts c LEFT JOIN theirs t ON t.id = c.id
