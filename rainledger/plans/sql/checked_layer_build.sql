WITH silver AS {{silver_hourly}}, checks (model, column_name, rows_checked, filled) AS (
    SELECT 'bronze', '_loaded_at', count(*), count(_loaded_at) FROM raw_hourly
    UNION ALL SELECT 'bronze', 'time', count(*), count("time") FROM raw_hourly
    UNION ALL SELECT 'silver', 'medido_em', count(*), count(medido_em) FROM silver
    UNION ALL SELECT 'silver', 'data_medicao', count(*), count(data_medicao) FROM silver
    UNION ALL SELECT 'daily', 'data_medicao', count(*), count(data_medicao) FROM {{daily_climate}}
    UNION ALL SELECT 'monthly', 'mes', count(*), count(mes) FROM {{monthly_climate}}
)
SELECT model, column_name, rows_checked, rows_checked - filled AS failures,
       rows_checked = filled AS passed, model = 'silver' AS blocks_gold
FROM checks
