SELECT CASE WHEN regexp_matches("time", '^\d{4}-\d\d') THEN left("time", 7) ELSE 'none' END AS month_key,
       count(*) AS row_count, count(DISTINCT (_source, _loaded_at)) AS loads, count(precipitation) AS rain_values,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM raw_hourly
GROUP BY ALL
