-- The usable row of each site and hour that was loaded last.
SELECT *, count(*) OVER (PARTITION BY latitude, longitude, medido_em) AS copies
FROM {{usable_readings}}
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, medido_em ORDER BY _loaded_at DESC, tie_rank DESC) = 1
