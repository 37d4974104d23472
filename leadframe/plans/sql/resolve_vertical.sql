WITH fc AS (SELECT campaign, arg_min(vertical, category_key) AS vertical FROM category_mappings WHERE enabled
            GROUP BY campaign)
SELECT p.id, p.campaign,
       CASE WHEN fc.vertical IN ('auto', 'health', 'medicare', 'home') THEN fc.vertical ELSE 'auto' END AS vertical
FROM pings p LEFT JOIN fc ON fc.campaign = p.campaign
