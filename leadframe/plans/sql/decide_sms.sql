WITH rc AS (SELECT DISTINCT phone FROM contact_history
            WHERE contact_type = 'sms' AND contacted_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY),
fc AS (SELECT campaign, category_key, list_id FROM (
         SELECT campaign, category_key, list_id, row_number() OVER (PARTITION BY campaign ORDER BY category_key) AS rn
         FROM category_mappings WHERE enabled) WHERE rn = 1),
d AS (SELECT m.id, m.phone, rc.phone IS NOT NULL AS contacted_recently,
             CASE WHEN rc.phone IS NOT NULL THEN 'sms_suppressed' WHEN fc.campaign IS NULL THEN 'no_category'
                  ELSE 'campaignkit_trigger' END AS sms_action, fc.category_key AS k, fc.list_id AS l
      FROM mid_term m LEFT JOIN rc ON rc.phone = m.phone LEFT JOIN fc ON fc.campaign = m.campaign)
SELECT id, phone, contacted_recently, sms_action,
       CASE WHEN sms_action = 'campaignkit_trigger' THEN k END AS category_key,
       CASE WHEN sms_action = 'campaignkit_trigger' THEN coalesce(TRY_CAST(l AS INTEGER), 92) END AS list_id
FROM d
