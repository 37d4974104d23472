WITH z AS (SELECT DISTINCT phone FROM pings WHERE zip IS NOT NULL)
SELECT m.id, m.phone, z.phone IS NULL AS enrichment_needed,
       CASE WHEN z.phone IS NULL THEN 'top_of_funnel' ELSE 'ringba_direct' END AS rtb_action,
       CASE WHEN z.phone IS NULL THEN 'enrichment_needed' ELSE 'ringba_direct' END AS next_state
FROM mid_term m LEFT JOIN z ON z.phone = m.phone
