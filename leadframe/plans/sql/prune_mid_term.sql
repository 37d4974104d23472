SELECT id, vertical, phone, created_at FROM mid_term
WHERE NOT (created_at + INTERVAL 180 DAY < TIMESTAMPTZ '2024-06-01 00:00:00+00')
