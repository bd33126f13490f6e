WITH feeds AS (
    SELECT _source, count(DISTINCT _loaded_at) AS loads, max(_loaded_at) AS last_loaded_at,
           max(medido_em) FILTER (NOT isnan(precipitation)) AS last_rain_reading
    FROM {{timed_rows}}
    GROUP BY ALL
), aged AS (
    SELECT *, (timezone('UTC', max(last_loaded_at) OVER ())::DATE - timezone('UTC', last_loaded_at)::DATE)::INTEGER
        AS days_behind
    FROM feeds
)
SELECT location_id, coalesce(loads, 0) AS loads, last_loaded_at, last_rain_reading, days_behind,
       CASE WHEN _source IS NULL THEN 'never' WHEN days_behind = 0 THEN 'fresh' ELSE 'stale' END AS state
FROM locations LEFT JOIN aged ON _source = 'meteo_' || nome
