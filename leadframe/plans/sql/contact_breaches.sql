WITH opt_outs AS (
  SELECT phone, opted_out_at AS at FROM list_contacts
  UNION ALL
  SELECT phone, responded_at FROM messages WHERE status = 'opted_out'
), proofs AS (
  SELECT c.id, 'dnc' AS rule, d.added_at AS since
  FROM contact_history c JOIN dnc_list d ON d.phone = c.phone
  WHERE d.added_at <= c.contacted_at AND (d.expires_at IS NULL OR d.expires_at > c.contacted_at)
  UNION ALL
  SELECT c.id, 'opted_out', o.at
  FROM contact_history c JOIN opt_outs o ON o.phone = c.phone AND o.at <= c.contacted_at
  UNION ALL
  SELECT c.id, 'too_soon', e.contacted_at
  FROM contact_history c JOIN contact_history e ON e.phone = c.phone
  WHERE c.contact_type = 'sms' AND e.contact_type = 'sms'
    AND e.contacted_at >= c.contacted_at - INTERVAL 720 HOUR
    AND (e.contacted_at < c.contacted_at OR (e.contacted_at = c.contacted_at AND e.id < c.id))
), latest AS (
  SELECT id, rule, max(since) AS since FROM proofs GROUP BY id, rule
)
SELECT c.id AS contact_id, l.rule, c.phone, c.contact_type, c.contacted_at, l.since
FROM latest l JOIN contact_history c ON c.id = l.id
