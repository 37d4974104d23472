WITH lt AS (SELECT ping_id, flow, action, category_matched, triggered_at FROM (
              SELECT *, row_number() OVER (PARTITION BY ping_id, flow ORDER BY triggered_at DESC, id DESC) AS rn
              FROM sequence_triggers WHERE ping_id IS NOT NULL) WHERE rn = 1)
SELECT p.id, p.phone, p.campaign, p.publisher_id, p.created_at, r.id AS response_id, r.bid_amount, r.won,
       m.id AS mts_id, m.vertical, m.seq_state, tr.action AS rtb_action, tr.triggered_at AS rtb_at,
       ts.action AS sms_action, ts.category_matched AS sms_category, ts.triggered_at AS sms_at
FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id LEFT JOIN mid_term m ON m.ping_id = p.id
LEFT JOIN lt tr ON tr.ping_id = p.id AND tr.flow = 'rtb' LEFT JOIN lt ts ON ts.ping_id = p.id AND ts.flow = 'sms'
