SELECT p.id, r.id AS response_id, p.created_at, right(p.phone, 4) AS phone_last4, p.campaign,
       coalesce(r.bid_status, 'pending') AS status, r.bid_amount, r.id IS NOT NULL AS has_response,
       r.bid_amount IS NOT NULL AS has_bid
FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id
WHERE p.publisher_id = 'pub_1111' AND NOT coalesce(r.won, false)
ORDER BY p.created_at DESC, p.id DESC, r.id DESC NULLS LAST
LIMIT 500
