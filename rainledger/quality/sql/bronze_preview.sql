SELECT * FROM raw_hourly ORDER BY _loaded_at, _source, COLUMNS(*) NULLS LAST LIMIT 5
