SELECT id, ping_id, phone, campaign, created_at FROM mid_term
WHERE vertical = 'medicare' AND seq_state = 'enrichment_needed'
ORDER BY created_at DESC, id DESC LIMIT 50 OFFSET 50
