SELECT m.id AS mts_id, m.ping_id, m.phone, m.vertical, m.campaign, 'rtb' AS flow,
       CASE WHEN m.requires_enrichment THEN 'top_of_funnel' ELSE 'ringba_direct' END AS action,
       m.requires_enrichment AS was_enrichment_required
FROM mid_term m
WHERE NOT EXISTS (SELECT 1 FROM sequence_triggers t WHERE t.mts_id = m.id AND t.flow = 'rtb')
