WITH arrivals AS (
    SELECT (nome_localidade, latitude, longitude, elevacao_m, fuso_horario, data_medicao) AS point_day,
           count(*) FILTER (_loaded_at >= TIMESTAMPTZ '2024-02-15 00:00:00+00') AS late_rows
    FROM {{silver_hourly}}
    GROUP BY ALL
)
SELECT days.*, CASE late_rows WHEN 0 THEN 'untouched' WHEN horas_com_dados THEN 'inserted' ELSE 'updated' END AS change
FROM {{daily_climate}} AS days
JOIN arrivals
  ON point_day IS NOT DISTINCT FROM (nome_localidade, latitude, longitude, elevacao_m, fuso_horario, data_medicao)
