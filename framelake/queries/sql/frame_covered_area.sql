-- Cuts each frame along all box edges and adds up the pieces that lie in some box.
WITH boxes AS (
    SELECT struct_pack(source_id, frame_number, frame_width, frame_height) AS frame,
        least(greatest(x_min, 0), frame_width) AS x1, least(greatest(x_max, 0), frame_width) AS x2,
        least(greatest(y_min, 0), frame_height) AS y1, least(greatest(y_max, 0), frame_height) AS y2
    FROM detections
    WHERE source_id IS NOT NULL AND frame_number IS NOT NULL AND frame_width > 0
        AND frame_height > 0
        AND x_max > x_min AND y_max > y_min
),
across AS (
    SELECT *, lead(x) OVER (PARTITION BY frame ORDER BY x) - x AS width
    FROM (SELECT DISTINCT frame, unnest([x1, x2]) AS x FROM boxes)
),
down AS (
    SELECT *, lead(y) OVER (PARTITION BY frame ORDER BY y) - y AS height
    FROM (SELECT DISTINCT frame, unnest([y1, y2]) AS y FROM boxes)
),
pieces AS (
    SELECT DISTINCT frame, x, y, width::BIGINT * height AS pixels
    FROM boxes JOIN across USING (frame) JOIN down USING (frame)
    WHERE x >= x1 AND x < x2 AND y >= y1 AND y < y2
    UNION ALL
    SELECT frame, NULL, NULL, 0 FROM boxes
)
SELECT frame.*, covered_pixels,
    covered_pixels / frame.frame_width / frame.frame_height AS covered_share
FROM (SELECT frame, sum(pixels)::BIGINT AS covered_pixels FROM pieces GROUP BY frame)
