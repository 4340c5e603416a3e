SELECT record_id, file_path, target_uri AS url, body AS text, strlen(body)::BIGINT AS body_bytes,
       strlen(body) = content_length AS is_complete
FROM wet_records WHERE warc_type = 'conversion'
