WITH highs AS (
    SELECT latitude, longitude, medido_em::DATE AS day, max(temperatura_c) AS high
    FROM {{latest_hourly}}
    GROUP BY ALL
    HAVING count(temperatura_c) = 24
), thresholds AS (
    SELECT latitude, longitude, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold_c
    FROM highs GROUP BY ALL
), hot AS (
    SELECT *, day - (row_number() OVER (PARTITION BY latitude, longitude ORDER BY day))::INTEGER AS run
    FROM highs JOIN thresholds USING (latitude, longitude)
    WHERE high > threshold_c
)
SELECT latitude, longitude, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days, threshold_c,
       max(high) AS peak_c, sum(high - threshold_c)::DECIMAL(18, 1) AS excess_c
FROM hot
GROUP BY latitude, longitude, threshold_c, run
HAVING count(*) >= 3
