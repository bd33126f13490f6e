WITH covered AS {{covered_months}}, slopes AS (
    SELECT later.latitude, later.longitude, later.mes,
           (later.rain_mm - earlier.rain_mm)::DOUBLE / (year(later.mes) - year(earlier.mes)) AS slope
    FROM covered AS later
    LEFT JOIN covered AS earlier
      ON earlier.latitude = later.latitude AND earlier.longitude = later.longitude
     AND month(earlier.mes) = month(later.mes) AND earlier.mes < later.mes
)
SELECT latitude, longitude, count(DISTINCT mes) AS months, count(slope) AS pairs,
       coalesce(sum(sign(slope)), 0)::BIGINT AS trend_score, median(slope) AS slope_mm_per_year
FROM slopes
GROUP BY ALL
