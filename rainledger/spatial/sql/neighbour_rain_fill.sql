WITH days AS (
    SELECT latitude, longitude, medido_em::DATE AS data_medicao, count(chuva_mm) AS hours, sum(chuva_mm) AS rain
    FROM {{latest_hourly}}
    GROUP BY ALL
), calendar AS (
    SELECT latitude, longitude,
           unnest(generate_series(min(data_medicao), max(data_medicao), INTERVAL 1 DAY))::DATE AS data_medicao
    FROM days
    GROUP BY latitude, longitude
), offers AS (
    SELECT pair.latitude, pair.longitude, data_medicao, rain AS offered, 1 / greatest(km, 1) ^ 2 AS weight
    FROM {{site_pairs}} AS pair
    JOIN days ON days.latitude = other_latitude AND days.longitude = other_longitude AND hours = 24
)
SELECT latitude, longitude, data_medicao, coalesce(hours, 0) AS rain_hours,
       count(weight) AS donors, sum(weight * offered) / sum(weight) AS estimate_mm
FROM calendar
LEFT JOIN days USING (latitude, longitude, data_medicao)
LEFT JOIN offers USING (latitude, longitude, data_medicao)
WHERE hours IS DISTINCT FROM 24
GROUP BY ALL
