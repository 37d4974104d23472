SELECT id, ping_id, phone, action, category_matched, triggered_at FROM sequence_triggers WHERE flow = 'sms'
ORDER BY triggered_at DESC, id DESC LIMIT 200
