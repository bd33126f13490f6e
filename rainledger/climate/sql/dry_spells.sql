WITH complete AS {{complete_days}}, spells AS (
    SELECT latitude, longitude, min(data_medicao) AS start_date, max(data_medicao) AS end_date,
           count(*)::INTEGER AS days
    FROM (
        SELECT *, data_medicao - (row_number() OVER site)::INTEGER AS run
        FROM complete
        WHERE rain_mm <= 0
        WINDOW site AS (PARTITION BY latitude, longitude ORDER BY data_medicao)
    )
    GROUP BY latitude, longitude, run
)
SELECT s.*, c.rain_mm AS next_rain_mm,
       row_number() OVER (PARTITION BY s.latitude, s.longitude ORDER BY days DESC, start_date) = 1 AS longest
FROM spells AS s
LEFT JOIN complete AS c ON c.latitude = s.latitude AND c.longitude = s.longitude AND c.data_medicao = s.end_date + 1
