WITH first_pings AS (
  SELECT publisher_id, phone, min((created_at, id)) AS ping
  FROM pings WHERE publisher_id IS NOT NULL
  GROUP BY publisher_id, phone
), phones AS (
  SELECT publisher_id, count(*) AS n FROM first_pings GROUP BY publisher_id
)
SELECT a.publisher_id AS earlier_publisher, b.publisher_id AS later_publisher, count(*) AS resold_phones,
       any_value(p.n) AS later_phones, count(*) / any_value(p.n)::DOUBLE AS resale_share
FROM first_pings a
JOIN first_pings b ON a.phone = b.phone AND a.publisher_id <> b.publisher_id AND a.ping < b.ping
JOIN phones p ON p.publisher_id = b.publisher_id
GROUP BY a.publisher_id, b.publisher_id
