-- Solves the normal equations of the centred examples, scaled so that all sums stay integers.
WITH lagged AS (
    SELECT source_id, window_start_sec, object_count::HUGEINT AS y,
        lag(y, 1) OVER video AS p, lag(y, 2) OVER video AS q, lead(y) OVER video IS NULL AS is_last
    FROM {{video_activity_timeline}}
    WINDOW video AS (PARTITION BY source_id ORDER BY window_start_sec)
),
moments AS (
    SELECT count(*) AS n, avg(y) AS mean_y, avg(p) AS mean_p, avg(q) AS mean_q,
        n * sum(p * p) - sum(p) * sum(p) AS pp, n * sum(q * q) - sum(q) * sum(q) AS qq,
        n * sum(p * q) - sum(p) * sum(q) AS pq,
        n * sum(p * y) - sum(p) * sum(y) AS py, n * sum(q * y) - sum(q) * sum(y) AS qy
    FROM lagged
    WHERE q IS NOT NULL
),
model AS (
    SELECT (qq * py - pq * qy) / nullif(pp * qq - pq * pq, 0) AS weight_last,
        (pp * qy - pq * py) / nullif(pp * qq - pq * pq, 0) AS weight_previous,
        mean_y - weight_last * mean_p - weight_previous * mean_q AS intercept
    FROM moments
)
SELECT source_id, window_start_sec + 10 AS next_window_start_sec,
    m.intercept + m.weight_last * y + m.weight_previous * p AS forecast,
    m.intercept, m.weight_last, m.weight_previous
FROM (SELECT *, (SELECT model FROM model) AS m FROM lagged WHERE is_last AND p IS NOT NULL)
