WITH candidates AS (
    SELECT class_name,
        if(max(confidence) < 0.5, 'low', if(max(confidence) < 0.75, 'mid', 'high')) AS band,
        detection_id, max(confidence) AS confidence
    FROM {{_classified_rows}}
    WHERE detection_id IS NOT NULL AND confidence BETWEEN 0 AND 1
    GROUP BY class_name, detection_id
)
SELECT *, count(*) OVER (PARTITION BY class_name, band) AS stratum_size
FROM candidates
QUALIFY row_number() OVER (PARTITION BY class_name, band ORDER BY sha256(detection_id)) <= 20
