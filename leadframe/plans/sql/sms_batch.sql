WITH lp AS (SELECT * FROM (SELECT id, phone, campaign, created_at,
                                  row_number() OVER (PARTITION BY phone ORDER BY created_at DESC, id DESC) AS rn
                           FROM pings) WHERE rn = 1),
rc AS (SELECT DISTINCT phone FROM contact_history
       WHERE contact_type = 'sms' AND contacted_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 30 DAY),
sel AS (SELECT lp.id AS ping_id, lp.phone, lp.created_at, c.category_key, c.list_id
        FROM lp JOIN category_mappings c ON c.campaign = lp.campaign AND c.enabled
        WHERE lp.phone NOT IN (SELECT phone FROM rc)
        ORDER BY lp.created_at, lp.id, c.category_key LIMIT 500)
SELECT ping_id, CASE WHEN phone LIKE '1%' THEN phone ELSE '1' || phone END AS phone_cc,
       coalesce(TRY_CAST(list_id AS INTEGER), 92) AS list_id, category_key AS source_url
FROM sel
