SELECT class_name, threshold_pct, count(*) FILTER (confidence >= threshold_pct / 100) AS kept_count,
    kept_count / count(*) AS kept_share,
    count(DISTINCT source_id) FILTER (confidence >= threshold_pct / 100) AS source_count
FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM {{_classified_rows}})
WHERE confidence BETWEEN 0 AND 1
GROUP BY class_name, threshold_pct
