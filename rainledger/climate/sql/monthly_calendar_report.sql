WITH months AS (
    SELECT latitude, longitude, date_trunc('month', medido_em)::DATE AS mes,
           count(chuva_mm) AS hours, sum(chuva_mm)::DECIMAL(18, 1) AS rain
    FROM {{latest_hourly}}
    GROUP BY ALL
), calendar AS (
    SELECT latitude, longitude, unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH))::DATE AS mes
    FROM months
    GROUP BY latitude, longitude
), listed AS (
    SELECT *, list_reverse(list(rain) OVER (PARTITION BY latitude, longitude ORDER BY mes ROWS 11 PRECEDING)) AS rains
    FROM calendar LEFT JOIN months USING (latitude, longitude, mes)
)
SELECT latitude, longitude, mes, coalesce(hours, 0) AS rain_hours, rain AS chuva_total_mm,
       list_sum(rains[:3])::DECIMAL(18, 1) AS chuva_acum_3m_mm,
       list_sum(rains[:6])::DECIMAL(18, 1) AS chuva_acum_6m_mm,
       list_sum(rains)::DECIMAL(18, 1) AS chuva_acum_12m_mm,
       (rain - rains[2])::DECIMAL(18, 1) AS chuva_delta_mm,
       (rain - 120)::DECIMAL(18, 1) AS balanco_hidrico_mm,
       list_avg(rains)::DECIMAL(27, 9)::DECIMAL(18, 1) AS chuva_media_12m_mm,
       CASE WHEN rain < 80 THEN 'CRÍTICO' WHEN rain < 120 THEN 'ATENÇÃO' ELSE 'NORMAL' END AS status_hidrico,
       if(chuva_media_12m_mm > 0, 100 * (rain - chuva_media_12m_mm) / chuva_media_12m_mm, NULL)
           ::DECIMAL(27, 9)::DECIMAL(18, 1) AS desvio_vs_media_12m_pct,
       list_count(rains)::INTEGER AS months_12m
FROM listed
