WITH arrivals AS (
    SELECT *, date_trunc('month', medido_em)::DATE AS mes, timezone('UTC', _loaded_at)::DATE AS arrived_on
    FROM {{usable_readings}}
), known AS (
    SELECT latitude, longitude, mes, known_on, measures.chuva_mm
    FROM (SELECT DISTINCT latitude, longitude, mes, arrived_on AS known_on FROM arrivals)
    JOIN arrivals USING (latitude, longitude, mes)
    WHERE arrived_on <= known_on
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, medido_em, known_on
                               ORDER BY _loaded_at DESC, tie_rank DESC) = 1
), classed AS (
    SELECT latitude, longitude, mes, known_on, count(chuva_mm) AS rain_hours,
           sum(chuva_mm)::DECIMAL(18, 1) AS chuva_total_mm,
           if(chuva_total_mm < 80, 'CRÍTICO', if(chuva_total_mm < 120, 'ATENÇÃO', 'NORMAL')) AS status_hidrico
    FROM known
    GROUP BY latitude, longitude, mes, known_on
)
SELECT *, lag(status_hidrico) OVER (PARTITION BY latitude, longitude, mes ORDER BY known_on) AS previous_status
FROM classed
