SELECT rtb_id, publisher_id, publisher_name, campaign, enabled, synced_at FROM publisher_rtb_mappings
ORDER BY campaign NULLS LAST, publisher_name NULLS LAST, rtb_id
