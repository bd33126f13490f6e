WITH maxima AS (
    SELECT latitude, longitude, max(rain_mm) AS highest
    FROM {{complete_days}}
    GROUP BY latitude, longitude, date_trunc('month', data_medicao)
    HAVING count(*) >= 20
), fits AS (
    SELECT latitude, longitude, unnest([1, 5, 10]) AS return_years, count(*) AS months, max(highest) AS observed_max_mm,
           avg(highest) AS mean, CASE WHEN count(*) >= 6 THEN stddev_samp(highest) * sqrt(6) / pi() END AS scale_mm
    FROM maxima
    GROUP BY latitude, longitude
)
SELECT latitude, longitude, return_years, months, observed_max_mm, mean - 0.5772156649 * scale_mm AS mode_mm, scale_mm,
       mode_mm - scale_mm * ln(-ln(1 - 1 / (12 * return_years))) AS level_mm
FROM fits
