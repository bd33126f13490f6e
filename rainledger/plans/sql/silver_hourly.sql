WITH labels AS (
    SELECT site.latitude AS raw_latitude, site.longitude AS raw_longitude, arg_min(label, location_id) AS label
    FROM (SELECT DISTINCT latitude, longitude FROM raw_hourly) AS site
    JOIN locations AS place
      ON abs(site.latitude - place.latitude) < 0.05 AND abs(site.longitude - place.longitude) < 0.05
    GROUP BY ALL
)
SELECT _loaded_at, _source, latitude, longitude, elevacao_m, timezone AS fuso_horario,
       coalesce(label, 'Desconhecido') AS nome_localidade,
       medido_em, medido_em::DATE AS data_medicao, hour(medido_em)::INTEGER AS hora,
       temperatura_c, temperatura_sensacao_c, chuva_mm, umidade_pct, orvalho_c, vento_velocidade_ms,
       vento_rajada_ms, vento_direcao_graus, pressao_mb, radiacao_wm2
FROM {{typed_rows}}
LEFT JOIN labels USING (raw_latitude, raw_longitude)
WHERE "time" IS NOT NULL
