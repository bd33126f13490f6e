WITH covered AS {{covered_months}}, episodes AS (
    SELECT latitude, longitude, min(mes) AS first_month, max(mes) AS last_month, count(*)::INTEGER AS months,
           sum(120 - rain_mm)::DECIMAL(18, 2) AS deficit_mm,
           (count(*) FILTER (rain_mm < 80))::INTEGER AS critical_months
    FROM (
        SELECT *, mes - to_months((row_number() OVER (PARTITION BY latitude, longitude ORDER BY mes))::INTEGER) AS run
        FROM covered
        WHERE rain_mm < 120
    )
    GROUP BY latitude, longitude, run
)
SELECT e.*, c.mes IS NOT NULL AS recovered
FROM episodes AS e
LEFT JOIN covered AS c
  ON c.latitude = e.latitude AND c.longitude = e.longitude AND c.mes = e.last_month + INTERVAL 1 MONTH
