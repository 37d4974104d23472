WITH timely AS (
  SELECT p.id, r.id AS response_id, r.bid_status,
    r.bid_status IS NULL OR r.bid_status NOT IN ('timeout', 'error', 'unconfigured') AS answered
  FROM pings p JOIN bid_responses r ON r.ping_id = p.id
  WHERE r.created_at BETWEEN p.created_at AND p.created_at + INTERVAL 2 SECOND
), judged AS (
  SELECT id, bool_or(answered) AS answered, arg_min(bid_status, response_id) AS bid_status FROM timely GROUP BY id
)
SELECT p.id, p.publisher_id, p.campaign, p.created_at, coalesce(j.bid_status, 'no_response') AS reason
FROM pings p LEFT JOIN judged j ON j.id = p.id
WHERE j.id IS NULL OR NOT j.answered
