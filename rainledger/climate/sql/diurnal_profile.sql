SELECT latitude, longitude, month(medido_em)::INTEGER AS month, hour(medido_em)::INTEGER AS hora, count(*) AS readings,
       sum(temperatura_c)::DOUBLE / count(temperatura_c) AS mean_temperature_c,
       median(temperatura_c::DOUBLE) AS median_temperature_c,
       sum(umidade_pct)::DOUBLE / count(umidade_pct) AS mean_humidity_pct,
       sum((chuva_mm > 0)::INTEGER) / count(chuva_mm) AS rain_share
FROM {{latest_hourly}}
GROUP BY ALL
