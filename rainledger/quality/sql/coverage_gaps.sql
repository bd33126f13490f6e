WITH readings AS (
    SELECT latitude, longitude, medido_em, list_max(tie_rank) > -1e9 AS has_data FROM {{winning_readings}}
), gaps AS (
    SELECT latitude, longitude, medido_em + INTERVAL 1 HOUR AS first_hour,
           lead(medido_em) OVER (PARTITION BY latitude, longitude ORDER BY medido_em) - INTERVAL 1 HOUR AS last_hour
    FROM readings
    WHERE has_data
    QUALIFY first_hour <= last_hour
)
SELECT *, date_diff('hour', first_hour, last_hour) + 1 AS hours,
       (SELECT count(*) FROM readings
        WHERE NOT has_data AND readings.latitude = gaps.latitude AND readings.longitude = gaps.longitude
          AND medido_em BETWEEN first_hour AND last_hour) AS empty_readings
FROM gaps
