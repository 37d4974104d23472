-- Profiles whose latest ping came from pub_1000, most recently seen first, first 100.
WITH base AS (
WITH j AS (SELECT p.*, r.bid_amount AS r_bid, r.won AS r_won, r.created_at AS r_at
           FROM pings p LEFT JOIN bid_responses r ON r.ping_id = p.id),
latest AS (SELECT phone, publisher_id, campaign FROM (
             SELECT phone, publisher_id, campaign,
                    row_number() OVER (PARTITION BY phone ORDER BY created_at DESC, id DESC) AS rn FROM pings) WHERE rn = 1),
lzip AS (SELECT phone, zip FROM (
             SELECT phone, zip, row_number() OVER (PARTITION BY phone ORDER BY created_at DESC, id DESC) AS rn
             FROM pings WHERE zip IS NOT NULL) WHERE rn = 1),
agg AS (SELECT phone, count(*) AS total_pings, count(*) FILTER (WHERE r_bid IS NOT NULL) AS total_bids,
               count(*) FILTER (WHERE r_won) AS total_wins, CAST(sum(r_bid) AS DOUBLE) AS total_revenue,
               CAST(sum(r_bid) AS DOUBLE) / count(r_bid) AS avg_bid_amount, max(r_bid) AS max_bid_amount,
               max(r_at) FILTER (WHERE r_bid IS NOT NULL) AS last_bid_at,
               min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
        FROM j GROUP BY phone),
c AS (SELECT phone, count(*) AS n, max(contacted_at) AS last_contacted_at FROM contact_history GROUP BY phone),
t AS (SELECT phone, max(action) AS last_action FROM sequence_triggers GROUP BY phone)
SELECT agg.phone, lzip.zip, latest.publisher_id, latest.campaign, total_pings, total_bids, total_wins, total_revenue,
       avg_bid_amount, max_bid_amount, last_bid_at, first_seen_at, last_seen_at,
       coalesce(c.n, 0) AS contact_count, c.last_contacted_at,
       CASE WHEN c.last_contacted_at IS NULL THEN 'never'
            WHEN epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(c.last_contacted_at) <= 2592000000000
            THEN 'active' ELSE 'dormant' END AS sms_state,
       t.last_action
FROM agg JOIN latest USING (phone) LEFT JOIN lzip USING (phone) LEFT JOIN c USING (phone) LEFT JOIN t USING (phone)
)
SELECT phone, zip, publisher_id, total_pings, last_seen_at, sms_state FROM base WHERE publisher_id = 'pub_1000'
ORDER BY last_seen_at DESC, phone LIMIT 100
