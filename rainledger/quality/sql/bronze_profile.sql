WITH cells AS (
    SELECT column_name, value
    FROM (SELECT * EXCLUDE ("time", timezone, _loaded_at, _source) FROM raw_hourly)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    WHERE NOT isnan(value)
    UNION ALL SELECT 'time', NULL FROM raw_hourly WHERE "time" IS NOT NULL
    UNION ALL SELECT 'timezone', NULL FROM raw_hourly WHERE timezone IS NOT NULL
    UNION ALL SELECT '_loaded_at', NULL FROM raw_hourly WHERE _loaded_at IS NOT NULL
    UNION ALL SELECT '_source', NULL FROM raw_hourly WHERE _source IS NOT NULL
), layout AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type
    FROM (DESCRIBE raw_hourly)
)
SELECT layout.column_name, column_no, data_type, (SELECT count(*) FROM raw_hourly) AS row_count,
       count(cells.column_name) AS non_null, min(value) AS min_value, max(value) AS max_value
FROM layout LEFT JOIN cells ON layout.column_name = cells.column_name
GROUP BY layout.column_name, column_no, data_type
