SELECT latitude, longitude, date_trunc('month', medido_em)::DATE AS mes,
       sum(chuva_mm)::DECIMAL(18, 2) AS rain_mm, count(chuva_mm) AS rain_hours
FROM {{latest_hourly}}
GROUP BY ALL
HAVING count(chuva_mm) >= 480
