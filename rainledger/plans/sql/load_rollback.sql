WITH faulty AS (
    SELECT DISTINCT _source, _loaded_at FROM {{reading_quarantine}} WHERE reasons NOT IN ('time', 'site', 'time,site')
), marked AS (
    SELECT *, EXISTS (FROM faulty WHERE (_source, _loaded_at) IS NOT DISTINCT FROM (r._source, r._loaded_at)) AS gone
    FROM raw_hourly AS r
), old_report AS {{monthly_water_report}},
new_report AS (
    WITH raw_hourly AS (SELECT * EXCLUDE (gone) FROM marked WHERE NOT gone) SELECT * FROM {{monthly_water_report}}
), withdrawn AS (
    WITH raw_hourly AS (SELECT * EXCLUDE (gone) FROM marked WHERE gone)
    SELECT (nome_localidade, latitude, longitude, elevacao_m, fuso_horario, date_trunc('month', data_medicao)::DATE) AS month,
           count(*) AS row_count
    FROM {{silver_hourly}}
    GROUP BY month
)
SELECT o.nome_localidade, o.latitude, o.longitude, o.elevacao_m, o.fuso_horario, o.mes,
       n.* EXCLUDE (nome_localidade, latitude, longitude, elevacao_m, fuso_horario, mes),
       CASE WHEN n.mes IS NULL THEN 'deleted' WHEN n IS DISTINCT FROM o THEN 'updated' ELSE 'untouched' END AS change,
       coalesce(row_count, 0) AS rows_withdrawn, o.status_hidrico AS old_status_hidrico
FROM old_report AS o
LEFT JOIN new_report AS n
  ON (n.nome_localidade, n.latitude, n.longitude, n.elevacao_m, n.fuso_horario, n.mes)
     IS NOT DISTINCT FROM (o.nome_localidade, o.latitude, o.longitude, o.elevacao_m, o.fuso_horario, o.mes)
LEFT JOIN withdrawn
  ON month IS NOT DISTINCT FROM (o.nome_localidade, o.latitude, o.longitude, o.elevacao_m, o.fuso_horario, o.mes)
