WITH counts AS (
    SELECT date_trunc('week', try_cast(ingestion_date[:10] AS DATE))::DATE AS week_start,
        class_name, count(*) AS object_count
    FROM {{_classified_rows}}
    WHERE regexp_matches(ingestion_date, '^\d{4}-\d\d-\d\d')
    GROUP BY ALL
),
shares AS (
    SELECT *, object_count / sum(object_count) OVER (PARTITION BY week_start) AS class_share
    FROM counts
    WHERE week_start IS NOT NULL
)
SELECT s.*, if(s.week_start - 7 IN (SELECT week_start FROM shares), coalesce(p.class_share, 0),
    NULL)
    AS previous_share
FROM shares s LEFT JOIN shares p ON p.class_name = s.class_name AND p.week_start = s.week_start - 7
