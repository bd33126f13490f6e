-- Rows with a site, a whole hour and no overflowing measure. The measures are one struct, and
-- tie_rank lists them with null as the lowest.
WITH listed AS (
    SELECT *,
           [temperatura_c, temperatura_sensacao_c, chuva_mm, umidade_pct, orvalho_c, vento_velocidade_ms,
            vento_rajada_ms, vento_direcao_graus, pressao_mb, radiacao_wm2] AS typed,
           [temperature_2m, apparent_temperature, precipitation, relativehumidity_2m, dewpoint_2m, windspeed_10m,
            windgusts_10m, winddirection_10m, pressure_msl, shortwave_radiation] AS given
    FROM {{typed_rows}}
)
SELECT latitude, longitude, medido_em, _loaded_at,
       struct_pack(temperatura_c, temperatura_sensacao_c, chuva_mm, umidade_pct, orvalho_c, vento_velocidade_ms,
                   vento_rajada_ms, vento_direcao_graus, pressao_mb, radiacao_wm2) AS measures,
       [coalesce(number::DOUBLE, -1e9) FOR number IN typed] AS tie_rank
FROM listed
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND medido_em = date_trunc('hour', medido_em)
  AND list_count(typed) = len([number FOR number IN given IF NOT isnan(number)])
