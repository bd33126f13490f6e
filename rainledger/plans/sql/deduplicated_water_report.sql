WITH last_loads AS (
    SELECT * EXCLUDE (medido_em) FROM {{timed_rows}}
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, medido_em, if(NOT isnan(latitude + longitude), NULL, _source)
        ORDER BY _loaded_at DESC,
                 [if(NOT isnan(number), number, '-infinity'::DOUBLE) FOR number IN [
                     temperature_2m, apparent_temperature, precipitation, relativehumidity_2m, dewpoint_2m,
                     windspeed_10m, windgusts_10m, winddirection_10m, pressure_msl, shortwave_radiation, elevation
                 ]] DESC,
                 timezone DESC NULLS LAST) = 1
)
SELECT * FROM (WITH raw_hourly AS (SELECT * FROM last_loads) SELECT * FROM {{monthly_water_report}})
