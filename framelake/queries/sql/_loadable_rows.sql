SELECT *, if(source_type = 'video', floor(timestamp_sec / 10)::BIGINT, NULL) AS window_10s
FROM {{clean_staged_rows}}
WHERE source_type IN ('image', 'video')
