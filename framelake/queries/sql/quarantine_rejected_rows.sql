SELECT file_path, record_number, detection_id, reason,
    if(reason = 'duplicate', first_valid, NULL) AS kept_record_number
FROM {{_checked_backlog}}
WHERE reason IS NOT NULL
