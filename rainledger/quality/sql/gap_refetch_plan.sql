WITH calendar AS (
    SELECT generate_series(final_day - INTERVAL 2 YEAR, final_day::TIMESTAMP, INTERVAL 1 DAY) AS days
    FROM (SELECT timezone('UTC', max(_loaded_at))::DATE - 1 AS final_day FROM raw_hourly)
), complete AS (
    SELECT location_id, medido_em::DATE AS day
    FROM (SELECT location_id, unnest(['meteo_' || nome, 'meteo_' || nome || '_backfill']) AS _source FROM locations)
    JOIN {{timed_rows}} USING (_source)
    WHERE NOT isnan(precipitation) AND medido_em = date_trunc('hour', medido_em)
    GROUP BY ALL
    HAVING count(DISTINCT medido_em) = 24
), lacking AS (
    SELECT *, day - (row_number() OVER (PARTITION BY location_id ORDER BY day))::INTEGER AS run
    FROM (SELECT location_id, unnest((SELECT days FROM calendar))::DATE AS day FROM locations EXCEPT FROM complete)
)
SELECT location_id, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days
FROM lacking
GROUP BY location_id, run, date_trunc('month', day)
