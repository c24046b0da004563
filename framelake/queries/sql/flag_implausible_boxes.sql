WITH boxes AS (
    SELECT DISTINCT class_name, detection_id, width, height, bbox_area_ratio,
        ln(bbox_area_ratio) AS u, ln(width / height) AS v
    FROM detections
    WHERE class_name IS NOT NULL AND detection_id IS NOT NULL
        AND width > 0 AND height > 0 AND bbox_area_ratio > 0
),
centred AS (
    SELECT *, u - avg(u) OVER kind AS du, v - avg(v) OVER kind AS dv, var_pop(u) OVER kind AS uu,
        var_pop(v) OVER kind AS vv, covar_pop(u, v) OVER kind AS uv
    FROM boxes
    WINDOW kind AS (PARTITION BY class_name)
    QUALIFY count(*) OVER kind >= 30 AND uu * vv - uv * uv > 1e-9
)
SELECT class_name, detection_id, width, height, bbox_area_ratio,
    du * du / uu + (dv - du * uv / uu) ** 2 / (vv - uv * uv / uu) AS score
FROM centred
WHERE score > 9
