SELECT latitude, longitude, medido_em::DATE AS data_medicao, sum(chuva_mm)::DECIMAL(18, 2) AS rain_mm
FROM {{latest_hourly}}
GROUP BY ALL
HAVING count(chuva_mm) = 24
