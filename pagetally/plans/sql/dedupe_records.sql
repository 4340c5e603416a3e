SELECT DISTINCT record_id, file_path, record_no, warc_type, target_uri, warc_date, content_length, body, landed_at
FROM wet_records
