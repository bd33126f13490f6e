-- Every number rounded from its shortest decimal spelling. NaN and overflow give null.
SELECT * EXCLUDE (latitude, longitude),
       latitude AS raw_latitude,
       longitude AS raw_longitude,
       try_cast(latitude::VARCHAR AS DECIMAL(10, 6)) AS latitude,
       try_cast(longitude::VARCHAR AS DECIMAL(10, 6)) AS longitude,
       try_cast(elevation::VARCHAR AS DECIMAL(8, 1)) AS elevacao_m,
       try_cast(temperature_2m::VARCHAR AS DECIMAL(6, 1)) AS temperatura_c,
       try_cast(apparent_temperature::VARCHAR AS DECIMAL(6, 1)) AS temperatura_sensacao_c,
       try_cast(precipitation::VARCHAR AS DECIMAL(8, 2)) AS chuva_mm,
       try_cast(relativehumidity_2m::VARCHAR AS DECIMAL(5, 1)) AS umidade_pct,
       try_cast(dewpoint_2m::VARCHAR AS DECIMAL(6, 1)) AS orvalho_c,
       try_cast(windspeed_10m::VARCHAR AS DECIMAL(6, 1)) AS vento_velocidade_ms,
       try_cast(windgusts_10m::VARCHAR AS DECIMAL(6, 1)) AS vento_rajada_ms,
       try_cast(winddirection_10m::VARCHAR AS DECIMAL(5, 1)) AS vento_direcao_graus,
       try_cast(pressure_msl::VARCHAR AS DECIMAL(8, 2)) AS pressao_mb,
       try_cast(shortwave_radiation::VARCHAR AS DECIMAL(8, 2)) AS radiacao_wm2
FROM {{timed_rows}}
