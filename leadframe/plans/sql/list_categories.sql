SELECT campaign, category_key, vertical, list_id, enabled FROM category_mappings ORDER BY campaign, category_key
