SELECT DISTINCT *, trunc(x1)::INT AS x_min, trunc(y1)::INT AS y_min,
    trunc(x2)::INT AS x_max, trunc(y2)::INT AS y_max
FROM detector_boxes
