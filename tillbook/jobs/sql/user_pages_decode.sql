SELECT * EXCLUDE (source_id, extraction_id, fetched_at) FROM user_records
