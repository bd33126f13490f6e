WITH rainy AS (
    SELECT latitude, longitude, medido_em, chuva_mm,
           count(*) OVER (PARTITION BY latitude, longitude ORDER BY medido_em RANGE INTERVAL 6 HOUR PRECEDING) = 1
               AS opens
    FROM {{latest_hourly}}
    WHERE chuva_mm > 0
), grouped AS (
    SELECT *, max(if(opens, medido_em, NULL)) OVER (PARTITION BY latitude, longitude ORDER BY medido_em) AS first_hour
    FROM rainy
)
SELECT latitude, longitude, first_hour, max(medido_em) AS last_hour, count(*) AS rainy_hours,
       sum(chuva_mm)::DECIMAL(18, 2) AS total_mm, max(chuva_mm) AS peak_mm,
       first(medido_em ORDER BY chuva_mm DESC, medido_em) AS peak_hour
FROM grouped
GROUP BY ALL
