SELECT 'pings' AS table_name, count(*) AS row_count FROM pings
UNION ALL SELECT 'bid_responses', count(*) FROM bid_responses
UNION ALL SELECT 'mid_term', count(*) FROM mid_term
UNION ALL SELECT 'sequence_triggers', count(*) FROM sequence_triggers
UNION ALL SELECT 'contact_history', count(*) FROM contact_history
UNION ALL SELECT 'dnc_list', count(*) FROM dnc_list
UNION ALL SELECT 'list_contacts', count(*) FROM list_contacts
UNION ALL SELECT 'messages', count(*) FROM messages
UNION ALL SELECT 'ping_bodies', count(*) FROM ping_bodies
UNION ALL SELECT 'postbacks', count(*) FROM postbacks
UNION ALL SELECT 'category_mappings', count(*) FROM category_mappings
UNION ALL SELECT 'publisher_rtb_mappings', count(*) FROM publisher_rtb_mappings
