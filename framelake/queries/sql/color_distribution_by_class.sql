SELECT class_name, dominant_color_name, count(*) AS object_count
FROM {{_classified_rows}} GROUP BY ALL
