WITH stretches AS (
    SELECT latitude, longitude, year(medido_em)::INTEGER AS year, duration_hours,
           (sum(chuva_mm) OVER stretch)::DECIMAL(18, 2) AS max_rain_mm, medido_em AS window_end,
           (count(*) OVER stretch)::INTEGER AS hours_present
    FROM (
        SELECT latitude, longitude, medido_em, chuva_mm, unnest([1, 3, 6, 24, 72]) AS duration_hours
        FROM {{latest_hourly}}
        WHERE chuva_mm IS NOT NULL
    )
    WINDOW stretch AS (PARTITION BY latitude, longitude, duration_hours ORDER BY medido_em
                       RANGE to_hours(duration_hours - 1) PRECEDING)
)
SELECT * FROM stretches
QUALIFY row_number()
    OVER (PARTITION BY latitude, longitude, year, duration_hours ORDER BY max_rain_mm DESC, window_end) = 1
