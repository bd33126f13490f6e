SELECT latitude, longitude, medido_em, measures.*, _loaded_at
FROM {{usable_readings}}
WHERE measures.temperatura_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY medido_em DESC, _loaded_at DESC, tie_rank DESC) = 1
