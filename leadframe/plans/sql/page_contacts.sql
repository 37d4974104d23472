SELECT id, contact_type, channel, campaign, contacted_at FROM contact_history WHERE phone = '3125550142'
ORDER BY contacted_at DESC, id DESC LIMIT 100
