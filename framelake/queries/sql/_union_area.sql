-- The area that the enclosing query's boxes `a` and `b` cover together.
(a.x_max::BIGINT - a.x_min) * (a.y_max - a.y_min)
    + (b.x_max::BIGINT - b.x_min) * (b.y_max - b.y_min)
    - {{_shared_area}}
