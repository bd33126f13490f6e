WITH reloaded AS (
    SELECT hour(medido_em)::INTEGER AS hora,
           arg_min(tie_rank, _loaded_at) AS earliest, arg_max(tie_rank, _loaded_at) AS latest
    FROM {{load_readings}}
    GROUP BY latitude, longitude, medido_em
    HAVING count(*) > 1
), paired AS (
    SELECT hora,
           unnest(['temperatura_c', 'temperatura_sensacao_c', 'chuva_mm', 'umidade_pct', 'orvalho_c',
                   'vento_velocidade_ms', 'vento_rajada_ms', 'vento_direcao_graus', 'pressao_mb', 'radiacao_wm2'])
                       AS measure,
           nullif(unnest(earliest), -1e9)::DECIMAL(10, 2) AS was,
           nullif(unnest(latest), -1e9)::DECIMAL(10, 2) AS became
    FROM reloaded
)
SELECT measure, hora, count(*) AS pairs, count(became - was) AS compared, count(*) FILTER (became <> was) AS revised,
       count(became) - compared AS filled, count(was) - compared AS lost,
       sum(abs(became - was))::DOUBLE / compared AS mean_abs_change,
       max(abs(became - was))::DECIMAL(10, 2) AS max_abs_change
FROM paired
GROUP BY measure, hora
