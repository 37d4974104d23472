SELECT id, line_type,
       NOT coalesce(lower(line_type) IN ('landline', 'voip', 'invalid', 'tollfree', 'pager', 'payphone'), false)
         AS gate_pass
FROM pings
