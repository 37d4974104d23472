SELECT phone, count(*) AS total_contacts, max(contacted_at) AS last_contacted_at FROM contact_history GROUP BY phone
