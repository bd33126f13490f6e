WITH measured AS (
    SELECT latitude, longitude, medido_em::DATE AS day, sum(chuva_mm) AS rain,
           greatest(0.0135 * (sum(temperatura_c)::DOUBLE / 24 + 17.8) * sum(radiacao_wm2)::DOUBLE * 0.0036 / 2.45, 0)
               AS demand
    FROM {{latest_hourly}}
    GROUP BY ALL
    HAVING count(temperatura_c) = 24 AND count(radiacao_wm2) = 24 AND count(chuva_mm) = 24
)
SELECT latitude, longitude, date_trunc('month', day)::DATE AS mes, count(*)::INTEGER AS days,
       sum(rain)::DECIMAL(18, 2) AS rain_mm, sum(demand) AS demand_mm,
       (count(*) FILTER (rain < demand))::INTEGER AS deficit_days, sum(rain) / nullif(sum(demand), 0) AS rain_to_demand
FROM measured
GROUP BY ALL
