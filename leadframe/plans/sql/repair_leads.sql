WITH named AS (
  SELECT m.id, m.vertical, coalesce((
    SELECT arg_min(r.campaign, r.rtb_id) FROM publisher_rtb_mappings r
    WHERE r.campaign <> '' AND lower(trim(r.rtb_id)) = lower(trim(m.campaign))), m.campaign) AS new_campaign
  FROM mid_term m
), first_category AS (
  SELECT campaign, vertical FROM category_mappings WHERE enabled
  QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY category_key, id) = 1
), placed AS (
  SELECT n.*, CASE WHEN c.campaign IS NULL THEN n.vertical
    WHEN c.vertical IN ('auto', 'health', 'medicare', 'home') THEN c.vertical ELSE 'auto' END AS new_vertical
  FROM named n LEFT JOIN first_category c ON c.campaign = n.new_campaign
)
SELECT id, vertical, new_campaign, new_vertical, vertical IS DISTINCT FROM new_vertical AS moved FROM placed
