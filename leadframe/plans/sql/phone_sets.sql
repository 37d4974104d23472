WITH ph AS (SELECT phone FROM mid_term UNION SELECT phone FROM list_contacts),
v AS (SELECT phone, list_sort(list(DISTINCT vertical)) AS vs FROM mid_term WHERE vertical IS NOT NULL GROUP BY phone),
c AS (SELECT phone, list_sort(list(DISTINCT campaign)) AS cs FROM mid_term WHERE campaign IS NOT NULL GROUP BY phone),
l AS (SELECT phone, list_sort(list(DISTINCT list_id)) AS ls,
             count(*) FILTER (WHERE enroll_status IN ('enrolled', 'active')) AS ec,
             bool_or(enroll_status = 'opted_out') AS oo FROM list_contacts GROUP BY phone)
SELECT ph.phone, coalesce(v.vs, []) AS verticals_seen, coalesce(c.cs, []) AS campaigns_seen,
       coalesce(l.ls, []) AS list_ids, coalesce(l.ec, 0) AS enrolled_count, coalesce(l.oo, false) AS opted_out
FROM ph LEFT JOIN v USING (phone) LEFT JOIN c USING (phone) LEFT JOIN l USING (phone)
