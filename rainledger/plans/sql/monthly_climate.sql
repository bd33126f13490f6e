SELECT nome_localidade, latitude, longitude, elevacao_m, fuso_horario,
       date_trunc('month', days.data_medicao)::DATE AS mes,
       sum(days.chuva_total_mm)::DECIMAL(18, 1) AS chuva_total_mm,
       avg(days.chuva_total_mm)::DECIMAL(27, 9)::DECIMAL(18, 1) AS chuva_media_diaria_mm,
       count(*) FILTER (days.chuva_total_mm > 0) AS dias_com_chuva,
       avg(days.temperatura_media_c)::DECIMAL(24, 9)::DECIMAL(6, 1) AS temperatura_media_c,
       max(days.temperatura_max_c) AS temperatura_max_c,
       min(days.temperatura_min_c) AS temperatura_min_c,
       avg(days.umidade_media_pct)::DECIMAL(24, 9)::DECIMAL(5, 1) AS umidade_media_pct,
       avg(days.vento_velocidade_media_ms)::DECIMAL(24, 9)::DECIMAL(6, 1) AS vento_medio_ms,
       max(days.vento_rajada_max_ms) AS vento_rajada_max_ms,
       sum(days.radiacao_total_wm2)::DECIMAL(18, 0) AS radiacao_total_wm2,
       count(*) AS dias_com_dados
FROM {{daily_climate}} AS days
GROUP BY ALL
