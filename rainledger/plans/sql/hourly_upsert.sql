WITH starting AS (
    SELECT * FROM {{usable_readings}}
    WHERE _loaded_at < TIMESTAMPTZ '2024-02-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, medido_em ORDER BY _loaded_at DESC, tie_rank DESC) = 1
)
SELECT latitude, longitude, medido_em, unnest(ending.measures), ending._loaded_at,
       CASE WHEN starting._loaded_at IS NULL THEN 'inserted' WHEN starting.tie_rank <> ending.tie_rank THEN 'updated'
            WHEN starting._loaded_at <> ending._loaded_at THEN 'reloaded' ELSE 'untouched' END AS change
FROM {{winning_readings}} AS ending
LEFT JOIN starting USING (latitude, longitude, medido_em)
