WITH z AS (SELECT DISTINCT phone FROM pings WHERE zip IS NOT NULL),
rc AS (SELECT DISTINCT phone FROM contact_history
       WHERE contact_type = 'sms' AND contacted_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY),
fc AS (SELECT campaign, min(category_key) AS category_key FROM category_mappings WHERE enabled GROUP BY campaign)
SELECT m.id, z.phone IS NOT NULL AS has_known_zip, rc.phone IS NOT NULL AS contacted_recently,
       fc.campaign IS NOT NULL AS in_category,
       CASE WHEN z.phone IS NULL THEN 'top_of_funnel' ELSE 'ringba_direct' END AS rtb_action,
       CASE WHEN rc.phone IS NOT NULL THEN 'sms_suppressed' WHEN fc.campaign IS NULL THEN 'no_category'
            ELSE 'campaignkit_trigger' END AS sms_action,
       CASE WHEN rc.phone IS NULL AND fc.campaign IS NOT NULL THEN fc.category_key END AS category_key
FROM mid_term m LEFT JOIN z ON z.phone = m.phone LEFT JOIN rc ON rc.phone = m.phone
LEFT JOIN fc ON fc.campaign = m.campaign
