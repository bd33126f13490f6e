SELECT latitude, longitude, window_start, sum(chuva_mm)::DECIMAL(18, 2) AS rain_mm,
       count(chuva_mm) AS rain_hours, max(chuva_mm) AS peak_mm
FROM (
    SELECT latitude, longitude, chuva_mm,
           time_bucket(INTERVAL 6 HOUR, medido_em) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{latest_hourly}}
)
GROUP BY ALL
HAVING sum(chuva_mm) >= 50
