-- The area that the enclosing query's boxes `a` and `b` have in common.
greatest(least(a.x_max, b.x_max)::BIGINT - greatest(a.x_min, b.x_min), 0)
    * greatest(least(a.y_max, b.y_max)::BIGINT - greatest(a.y_min, b.y_min), 0)
