SELECT
    if((SELECT max(loaded_at)::DATE FROM detections) - loaded_at::DATE > 28, 'archive', 'warehouse')
        AS stored_in,
    loaded_at::DATE AS load_day, count(*) AS row_count, count(DISTINCT source_id) AS source_count,
    coalesce(sum(area_pixels), 0)::BIGINT AS area_sum
FROM detections
GROUP BY stored_in, load_day
