SELECT source_type, class_name, position_region,
    grouping(source_type, class_name, position_region)::INT AS rolled_up,
    count(*) AS object_count, avg(confidence) AS avg_confidence
FROM {{_classified_rows}}
GROUP BY CUBE (source_type, class_name, position_region)
HAVING object_count > 0
