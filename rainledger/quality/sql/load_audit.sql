SELECT _source, _loaded_at, count(*) AS rows_loaded, count(*) - count("time") AS null_times,
       min("time") AS first_time, max("time") AS last_time,
       (sum(count(*)) OVER (ORDER BY _loaded_at))::BIGINT AS table_total
FROM raw_hourly
GROUP BY _source, _loaded_at
