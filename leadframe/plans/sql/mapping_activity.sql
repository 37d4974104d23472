SELECT m.rtb_id, m.publisher_id, m.enabled, count(p.id) AS total_pings, max(p.created_at) AS last_seen_at,
       'https://lead-gateway.invalid/api/ping/' || m.rtb_id AS ping_url
FROM publisher_rtb_mappings m LEFT JOIN pings p ON p.campaign = m.rtb_id
GROUP BY m.rtb_id, m.publisher_id, m.enabled
