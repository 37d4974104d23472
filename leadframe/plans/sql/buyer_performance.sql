-- Per buyer: answers, bids, wins, win rate over bids, average bid, value of won bids, mean response time.
SELECT buyer_id, count(*) AS responses, count(*) FILTER (WHERE bid_amount IS NOT NULL) AS bids,
       count(*) FILTER (WHERE won) AS wins,
       CASE WHEN count(bid_amount) > 0 THEN round(count(*) FILTER (WHERE won) / count(bid_amount), 4) END AS win_rate,
       CAST(sum(bid_amount) AS DOUBLE) / count(bid_amount) AS avg_bid,
       coalesce(CAST(sum(bid_amount) FILTER (WHERE won) AS DOUBLE), 0.0) AS won_revenue,
       avg(response_time_ms) AS avg_response_ms
FROM bid_responses GROUP BY buyer_id
