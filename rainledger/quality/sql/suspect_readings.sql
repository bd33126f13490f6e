WITH readings AS (
    SELECT latitude, longitude, medido_em, temperatura_c FROM {{latest_hourly}} WHERE temperatura_c IS NOT NULL
), runs AS (
    SELECT *, medido_em - to_hours(row_number()
        OVER (PARTITION BY latitude, longitude, temperatura_c ORDER BY medido_em)) AS run
    FROM readings
)
SELECT latitude, longitude, 'stuck' AS kind, min(medido_em) AS first_hour, max(medido_em) AS last_hour,
       count(*) AS hours, temperatura_c
FROM runs
GROUP BY latitude, longitude, temperatura_c, run
HAVING count(*) >= 6
UNION ALL
SELECT latitude, longitude, 'spike', medido_em, medido_em, 1, temperatura_c
FROM readings
JOIN (SELECT latitude, longitude, medido_em + INTERVAL 1 HOUR AS medido_em, temperatura_c AS earlier FROM readings)
     USING (latitude, longitude, medido_em)
JOIN (SELECT latitude, longitude, medido_em - INTERVAL 1 HOUR AS medido_em, temperatura_c AS later FROM readings)
     USING (latitude, longitude, medido_em)
WHERE (temperatura_c > earlier + 5 AND temperatura_c > later + 5)
    OR (temperatura_c < earlier - 5 AND temperatura_c < later - 5)
