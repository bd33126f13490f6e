WITH old_report AS {{monthly_water_report}},
grown AS (SELECT * FROM raw_hourly UNION ALL BY NAME SELECT * FROM {{backfill_load}}),
new_report AS (WITH raw_hourly AS (SELECT * FROM grown) SELECT * FROM {{monthly_water_report}})
SELECT n.*, if(o.mes IS NULL, 'inserted', 'updated') AS change,
       o.chuva_total_mm AS old_chuva_total_mm, o.status_hidrico AS old_status_hidrico
FROM (FROM new_report EXCEPT FROM old_report) AS n
LEFT JOIN old_report AS o
  ON (n.nome_localidade, n.latitude, n.longitude, n.elevacao_m, n.fuso_horario, n.mes)
     IS NOT DISTINCT FROM (o.nome_localidade, o.latitude, o.longitude, o.elevacao_m, o.fuso_horario, o.mes)
