-- Each row lists the rain of its last twelve rows, newest first, and reads its figures off that list.
WITH listed AS (
    SELECT *, list_reverse(list(chuva_total_mm) OVER (
                  PARTITION BY nome_localidade
                  ORDER BY mes, latitude NULLS LAST, longitude NULLS LAST, elevacao_m NULLS LAST,
                           fuso_horario NULLS LAST
                  ROWS 11 PRECEDING)) AS rains
    FROM {{monthly_climate}}
)
SELECT * EXCLUDE (rains),
       list_sum(rains[:3])::DECIMAL(18, 1) AS chuva_acum_3m_mm,
       list_sum(rains[:6])::DECIMAL(18, 1) AS chuva_acum_6m_mm,
       list_sum(rains)::DECIMAL(18, 1) AS chuva_acum_12m_mm,
       (rains[1] - rains[2])::DECIMAL(18, 1) AS chuva_delta_mm,
       (rains[1] - 120)::DECIMAL(18, 1) AS balanco_hidrico_mm,
       list_avg(rains)::DECIMAL(27, 9)::DECIMAL(18, 1) AS chuva_media_12m_mm,
       CASE WHEN rains[1] < 80 THEN 'CRÍTICO' WHEN rains[1] < 120 THEN 'ATENÇÃO' ELSE 'NORMAL' END AS status_hidrico,
       if(chuva_media_12m_mm > 0, 100 * (rains[1] - chuva_media_12m_mm) / chuva_media_12m_mm, NULL)
           ::DECIMAL(27, 9)::DECIMAL(18, 1) AS desvio_vs_media_12m_pct
FROM listed
