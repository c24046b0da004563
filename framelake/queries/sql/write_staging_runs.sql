SELECT run_id, count(*) AS total_rows, count(*) FILTER (source_type = 'image') AS image_rows,
    count(*) FILTER (source_type = 'video') AS video_rows,
    count(DISTINCT source_id) AS source_count, sum(area_pixels)::BIGINT AS area_sum
FROM {{enrich_detector_boxes}}
GROUP BY run_id
