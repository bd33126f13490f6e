WITH ranked AS (
    SELECT *, row_number()
        OVER (PARTITION BY latitude, longitude, medido_em ORDER BY _loaded_at DESC, tie_rank DESC) = 1 AS wins
    FROM {{usable_readings}}
), months AS (
    SELECT latitude, longitude, date_trunc('month', medido_em)::DATE AS mes,
           count(*) AS rows_all, count(*) FILTER (wins) AS rows_once,
           sum(measures.chuva_mm)::DECIMAL(18, 1) AS rain_all_mm,
           (sum(measures.chuva_mm) FILTER (wins))::DECIMAL(18, 1) AS rain_once_mm
    FROM ranked
    GROUP BY ALL
)
SELECT *, if(rain_all_mm < 80, 'CRÍTICO', if(rain_all_mm < 120, 'ATENÇÃO', 'NORMAL')) AS status_all,
       if(rain_once_mm < 80, 'CRÍTICO', if(rain_once_mm < 120, 'ATENÇÃO', 'NORMAL')) AS status_once,
       status_all <> status_once AS status_differs
FROM months
