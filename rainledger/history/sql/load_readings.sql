-- One usable row per site, hour and load time.
SELECT * FROM {{usable_readings}}
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, medido_em, _loaded_at ORDER BY tie_rank DESC) = 1
