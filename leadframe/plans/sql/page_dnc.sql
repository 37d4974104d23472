SELECT id, phone, source, reason, added_at, expires_at FROM dnc_list ORDER BY added_at DESC, id DESC LIMIT 100
