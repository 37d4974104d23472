SELECT phone, max(action) AS max_action, arg_max(action, (triggered_at, id)) AS latest_action,
       max(triggered_at) AS latest_at
FROM sequence_triggers GROUP BY phone
