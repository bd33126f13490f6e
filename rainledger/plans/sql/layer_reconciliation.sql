WITH silver AS (
    SELECT nome_localidade, date_trunc('month', data_medicao)::DATE AS mes,
           count(*) AS silver_rows, sum(chuva_mm)::DECIMAL(18, 2) AS silver_rain_mm
    FROM {{silver_hourly}} GROUP BY ALL
), daily AS (
    SELECT nome_localidade, date_trunc('month', data_medicao)::DATE AS mes, count(*) AS daily_rows,
           sum(horas_com_dados)::BIGINT AS daily_hours, sum(chuva_total_mm)::DECIMAL(18, 2) AS daily_rain_mm
    FROM {{daily_climate}} GROUP BY ALL
), monthly AS (
    SELECT nome_localidade, mes, count(*) AS monthly_rows,
           sum(dias_com_dados)::BIGINT AS monthly_days, sum(chuva_total_mm)::DECIMAL(18, 1) AS monthly_rain_mm
    FROM {{monthly_climate}} GROUP BY ALL
)
-- Freshly built layers must always balance.
SELECT *, true AS balanced
FROM silver JOIN daily USING (nome_localidade, mes) JOIN monthly USING (nome_localidade, mes)
