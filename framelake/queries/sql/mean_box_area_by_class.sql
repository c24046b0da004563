SELECT class_name, avg(area_pixels) AS avg_area_pixels, avg(bbox_area_ratio) AS avg_area_ratio
FROM {{_classified_rows}}
GROUP BY ALL
