WITH after_load AS (FROM detections UNION ALL BY NAME FROM {{_loadable_rows}})
FROM (WITH detections AS (FROM after_load) FROM {{run_report_suite}})
