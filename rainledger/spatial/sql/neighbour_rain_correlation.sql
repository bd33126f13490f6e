WITH complete AS {{complete_days}}
SELECT latitude, longitude, other_latitude, other_longitude, count(*) AS days,
       count(*) FILTER (rain_mm > 0 AND other_rain > 0) AS both_rainy,
       CASE WHEN count(DISTINCT rain_mm) > 1 AND count(DISTINCT other_rain) > 1
            THEN corr(rain_mm, other_rain) END AS correlation
FROM {{site_pairs}}
JOIN complete USING (latitude, longitude)
JOIN complete AS other (other_latitude, other_longitude, data_medicao, other_rain)
     USING (other_latitude, other_longitude, data_medicao)
WHERE (latitude, longitude) < (other_latitude, other_longitude)
GROUP BY ALL
HAVING count(*) >= 10
