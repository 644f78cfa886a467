SELECT endpoint, fetch_id, pos, reason, record FROM classified WHERE reason IS NOT NULL
