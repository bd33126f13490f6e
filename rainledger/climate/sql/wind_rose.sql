SELECT latitude, longitude, sector, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY latitude, longitude) AS share,
       sum(vento_velocidade_ms)::DOUBLE / count(*) AS mean_speed_ms, max(vento_rajada_ms) AS max_gust_ms
FROM (
    SELECT *, if(vento_direcao_graus >= 348.75, 0, ((vento_direcao_graus * 100)::INTEGER + 1125) // 2250) AS sector
    FROM {{latest_hourly}}
    WHERE vento_velocidade_ms > 0 AND vento_direcao_graus BETWEEN 0 AND 360
)
GROUP BY latitude, longitude, sector
