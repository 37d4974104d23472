-- Health daily stats for May 2024, newest first, first 90.
WITH base AS (
WITH cat AS (SELECT campaign, vertical FROM category_mappings WHERE enabled),
ct AS (SELECT DISTINCT ping_id, id AS contact_id FROM contact_history WHERE contact_type = 'sms' AND ping_id IS NOT NULL),
j AS (
  SELECT p.created_at, p.campaign, p.publisher_id, r.id AS response_id, r.bid_amount, r.won, r.response_time_ms,
         c.vertical AS cat_vertical, ct.contact_id
  FROM pings p
  LEFT JOIN bid_responses r ON r.ping_id = p.id
  LEFT JOIN ct ON ct.ping_id = p.id
  LEFT JOIN cat c ON c.campaign = p.campaign)
SELECT CAST(created_at AS DATE) AS stat_date, coalesce(cat_vertical, 'unknown') AS vertical,
       coalesce(campaign, 'unknown') AS campaign, publisher_id,
       count(*) AS total_pings,
       count(*) FILTER (WHERE bid_amount IS NOT NULL) AS total_bids,
       count(*) FILTER (WHERE won) AS total_wins,
       count(*) FILTER (WHERE response_id IS NOT NULL AND bid_amount IS NULL) AS total_no_bids,
       count(*) FILTER (WHERE contact_id IS NOT NULL) AS total_sms_sent,
       CAST(sum(bid_amount) AS DOUBLE) / count(bid_amount) AS avg_bid_amount,
       max(bid_amount) AS max_bid_amount,
       CAST(sum(bid_amount) AS DOUBLE) AS total_revenue,
       avg(response_time_ms) AS avg_response_ms
FROM j GROUP BY 1, 2, 3, 4
)
SELECT stat_date, vertical, campaign, publisher_id, total_pings, total_bids, total_revenue FROM base
WHERE vertical = 'health' AND stat_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
ORDER BY stat_date DESC, vertical, campaign, publisher_id NULLS FIRST LIMIT 90
