SELECT class_name, count(*) AS object_count FROM {{_classified_rows}} GROUP BY ALL
