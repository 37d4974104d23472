WITH z AS (SELECT DISTINCT phone FROM pings WHERE zip IS NOT NULL)
SELECT m.id, m.vertical, CASE WHEN z.phone IS NULL THEN 'enrichment_needed' ELSE 'ringba_direct' END AS seq_state
FROM mid_term m LEFT JOIN z ON z.phone = m.phone
