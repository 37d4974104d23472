WITH fr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ping_id ORDER BY id) AS rn FROM bid_responses)
            WHERE rn = 1),
fc AS (SELECT campaign, vertical FROM (
         SELECT campaign, vertical, row_number() OVER (PARTITION BY campaign ORDER BY category_key) AS rn
         FROM category_mappings WHERE enabled) WHERE rn = 1)
SELECT p.id AS ping_id,
       CASE WHEN fc.vertical IN ('auto', 'health', 'medicare', 'home') THEN fc.vertical ELSE 'auto' END AS vertical,
       p.phone, p.zip, p.publisher_id, p.campaign, coalesce(fr.bid_status, 'no_bid') AS rtb_status, fr.bid_amount,
       fr.buyer_id, coalesce(fr.won, false) AS won, p.zip IS NULL AS requires_enrichment,
       CASE WHEN p.zip IS NULL THEN 'enrichment_needed' ELSE 'ringba_direct' END AS seq_state, p.created_at,
       p.created_at + INTERVAL 180 DAY AS expires_at
FROM pings p LEFT JOIN fr ON fr.ping_id = p.id LEFT JOIN fc ON fc.campaign = p.campaign
WHERE p.publisher_id IS NOT NULL AND p.campaign IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mid_term m WHERE m.ping_id = p.id)
