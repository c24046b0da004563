SELECT source_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {{_classified_rows}}
WHERE source_id IS NOT NULL
GROUP BY source_id
QUALIFY approx_rows * 500 >= total_rows
