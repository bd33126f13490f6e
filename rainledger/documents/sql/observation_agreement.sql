WITH records AS (
    SELECT row_number() OVER (ORDER BY document_id, record_no) AS location_id, node ->> '$.station.code' AS station,
           node ->> '$.observed' AS "time",
           [if(json_type(node, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(node ->> path AS DOUBLE), NULL) FOR path IN [
               '$.air.temp', '$.air.humidity', '$.air.pressure', '$.wind.speed', '$.wind.gust', '$.rain.1h',
               '$.station.position.lat', '$.station.position.lon']] AS numbers
    FROM {{document_records}}
    WHERE json_type(node, '$.station.code') = 'VARCHAR'
), timed AS (
    WITH raw_hourly AS (FROM records) SELECT * FROM {{timed_rows}}
), nearest AS (
    WITH locations AS (
        SELECT location_id, numbers[7] AS latitude, numbers[8] AS longitude FROM records
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    )
    SELECT * FROM {{nearest_sites}} WHERE place = 1
), pairs AS (
    SELECT station,
           unnest(['temperatura_c', 'umidade_pct', 'pressao_mb', 'vento_velocidade_ms', 'vento_rajada_ms', 'chuva_mm']) AS measure,
           unnest([temperatura_c, umidade_pct, pressao_mb, vento_velocidade_ms, vento_rajada_ms, chuva_mm]) AS reading,
           unnest([try_cast(numbers[1]::VARCHAR AS DECIMAL(6, 1)), try_cast(numbers[2]::VARCHAR AS DECIMAL(5, 1)),
                   try_cast(numbers[3]::VARCHAR AS DECIMAL(8, 2)), try_cast(numbers[4]::VARCHAR AS DECIMAL(6, 1)),
                   try_cast(numbers[5]::VARCHAR AS DECIMAL(6, 1)), try_cast(numbers[6]::VARCHAR AS DECIMAL(8, 2))]) AS observed
    FROM timed
    LEFT JOIN nearest USING (location_id)
    LEFT JOIN {{latest_hourly}} USING (latitude, longitude, medido_em)
)
SELECT station, measure, count(*) AS observations, count(reading) AS pairs,
       round(avg(reading - observed)::DECIMAL(24, 10), 4)::DECIMAL(12, 4) AS bias,
       round(avg(abs(reading - observed))::DECIMAL(24, 10), 4)::DECIMAL(12, 4) AS mean_abs_error,
       max(abs(reading - observed))::DECIMAL(10, 2) AS max_abs_error
FROM pairs
WHERE observed IS NOT NULL
GROUP BY station, measure
