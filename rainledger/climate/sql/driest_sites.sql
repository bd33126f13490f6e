SELECT mes, (row_number() OVER (PARTITION BY mes ORDER BY rain_mm, latitude, longitude))::INTEGER AS place,
       latitude, longitude, rain_mm, (rain_mm - 120)::DECIMAL(18, 2) AS balance_mm, rain_hours,
       count(*) OVER (PARTITION BY mes) AS sites_ranked
FROM {{covered_months}}
QUALIFY place <= 10
