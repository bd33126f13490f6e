WITH loaded AS (
    SELECT 'daily' AS feed, response_id, 'meteo_' || nome AS _source
    FROM {{daily_run_answers}} JOIN locations USING (location_id) WHERE state = 'loaded'
    UNION ALL
    SELECT 'backfill', response_id, 'meteo_' || nome || '_backfill'
    FROM {{backfill_outcomes}} JOIN locations USING (location_id) WHERE outcome = 'loaded'
    UNION ALL
    SELECT 'adhoc', response_id, 'meteo' FROM adhoc_responses WHERE status = 200
), members AS (
    SELECT _source, json_extract_string(doc, '$.hourly.time[*]') AS times,
           unnest(json_keys(doc, '$.hourly')) AS variable, unnest(json_extract(doc, '$.hourly.*')) AS member
    FROM loaded JOIN {{payloads}} USING (feed, response_id)
    WHERE sound AND hours > 0
), new_members AS (
    SELECT * FROM members WHERE variable NOT IN (SELECT column_name FROM (DESCRIBE raw_hourly))
), bronze AS (
    SELECT * FROM raw_hourly
    UNION ALL BY NAME SELECT * FROM {{daily_bronze_load}}
    UNION ALL BY NAME SELECT * FROM {{backfill_load}}
    UNION ALL BY NAME SELECT * FROM {{adhoc_ingest}}
), cells AS (
    SELECT _source, variable, false AS added, "time", value
    FROM bronze UNPIVOT INCLUDE NULLS (value FOR variable IN (
        temperature_2m, apparent_temperature, relativehumidity_2m, dewpoint_2m, precipitation,
        windspeed_10m, windgusts_10m, winddirection_10m, pressure_msl, shortwave_radiation))
    UNION ALL
    SELECT _source, variable, true, NULL, NULL FROM new_members
    UNION ALL
    SELECT _source, variable, true, times[place], try_cast(element AS DOUBLE)
    FROM (SELECT *, generate_subscripts(json_extract(member, '$[*]'), 1) AS place,
                 unnest(json_extract(member, '$[*]')) AS element FROM new_members)
    WHERE json_type(element) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), figures AS (
    SELECT _source, variable, count(*) AS filled, min(value) AS min_value, max(value) AS max_value,
           min("time") AS first_time, max("time") AS last_time
    FROM cells WHERE NOT isnan(value) GROUP BY ALL
)
SELECT s._source, v.variable, added, row_count, coalesce(filled, 0) AS non_null, min_value, max_value, first_time, last_time
FROM (SELECT _source, count(*) AS row_count FROM bronze GROUP BY _source) AS s
CROSS JOIN (SELECT DISTINCT variable, added FROM cells) AS v
LEFT JOIN figures AS f ON f._source IS NOT DISTINCT FROM s._source AND f.variable = v.variable
