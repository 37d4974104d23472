WITH rc AS (SELECT DISTINCT phone FROM contact_history
            WHERE contact_type = 'sms' AND contacted_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY),
fc AS (SELECT campaign, category_key, list_id FROM (
         SELECT campaign, category_key, list_id, row_number() OVER (PARTITION BY campaign ORDER BY category_key) AS rn
         FROM category_mappings WHERE enabled) WHERE rn = 1)
SELECT m.id AS mts_id, CASE WHEN m.phone LIKE '1%' THEN m.phone ELSE '1' || m.phone END AS phone_cc,
       coalesce(TRY_CAST(fc.list_id AS INTEGER), 92) AS list_id, fc.category_key AS source_url
FROM mid_term m LEFT JOIN rc ON rc.phone = m.phone JOIN fc ON fc.campaign = m.campaign
WHERE rc.phone IS NULL
