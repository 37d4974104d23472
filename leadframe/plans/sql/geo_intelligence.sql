-- Per zip (non-blank) counts over ping x responses.
SELECT p.zip, count(*) AS total_pings, count(*) FILTER (WHERE r.bid_amount IS NOT NULL) AS total_bids,
       count(*) FILTER (WHERE r.won) AS total_wins,
       CAST(sum(r.bid_amount) AS DOUBLE) / count(r.bid_amount) AS avg_bid_amount,
       round(count(*) FILTER (WHERE r.bid_amount IS NOT NULL) / count(*), 4) AS bid_rate
FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id
WHERE p.zip IS NOT NULL AND length(trim(p.zip)) > 0
GROUP BY p.zip
