WITH loads AS (
    SELECT _source, _loaded_at, count(*) AS n,
           epoch_us(_loaded_at) - epoch_us(lag(_loaded_at) OVER (PARTITION BY _source ORDER BY _loaded_at))
               < 36 * 3600e6 AS continues
    FROM raw_hourly
    WHERE starts_with(_source, 'meteo_') AND NOT ends_with(_source, '_backfill')
    GROUP BY _source, _loaded_at
), grouped AS (
    SELECT *, max(if(continues, NULL, _loaded_at)) OVER (PARTITION BY _source ORDER BY _loaded_at) AS first_loaded_at
    FROM loads
)
SELECT _source, first_loaded_at, max(_loaded_at) AS last_loaded_at, count(*) AS loads, sum(n)::BIGINT AS row_count
FROM grouped
GROUP BY ALL
