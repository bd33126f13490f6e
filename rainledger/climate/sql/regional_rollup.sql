SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
            WHEN cell_latitude IS NOT NULL THEN 'cell' ELSE 'all' END AS level,
       cell_latitude, cell_longitude, year, month, count(DISTINCT (latitude, longitude)) AS sites,
       count(*) AS site_months, sum(rain_mm)::DOUBLE / count(*) AS mean_rain_mm,
       count(*) FILTER (rain_mm < 80) AS critical_months,
       count(*) FILTER (rain_mm >= 80 AND rain_mm < 120) AS attention_months
FROM (
    SELECT *, floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude,
           year(mes)::INTEGER AS year, month(mes)::INTEGER AS month
    FROM {{covered_months}}
)
GROUP BY ROLLUP ((cell_latitude, cell_longitude), year, month)
HAVING count(*) > 0
