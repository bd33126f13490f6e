WITH known AS (
    SELECT latitude, longitude, medido_em, temperatura_c::DOUBLE AS value,
           (lead(temperatura_c) OVER site)::DOUBLE AS next_value,
           date_diff('hour', medido_em, lead(medido_em) OVER site) AS span
    FROM {{latest_hourly}}
    WHERE temperatura_c IS NOT NULL
    WINDOW site AS (PARTITION BY latitude, longitude ORDER BY medido_em)
)
SELECT latitude, longitude, medido_em, value AS temperatura_c, false AS interpolated FROM known
UNION ALL
SELECT latitude, longitude, medido_em + to_hours(step), value + (next_value - value) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM known WHERE span <= 7)
