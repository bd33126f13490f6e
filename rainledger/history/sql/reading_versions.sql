WITH changes AS (
    SELECT * FROM {{load_readings}}
    QUALIFY tie_rank IS DISTINCT FROM lag(tie_rank)
        OVER (PARTITION BY latitude, longitude, medido_em ORDER BY _loaded_at)
)
SELECT latitude, longitude, medido_em, (row_number() OVER history)::INTEGER AS version, measures.*,
       _loaded_at AS valid_from, lead(_loaded_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY latitude, longitude, medido_em ORDER BY _loaded_at)
