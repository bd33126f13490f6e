-- The bronze rows of every sound response, still without their source.
SELECT feed, response_id,
       unnest(coalesce(json_extract(doc, '$.hourly.time')::VARCHAR[], list_resize([]::VARCHAR[], hours))) AS "time",
       unnest(json_extract(doc, '$.hourly.temperature_2m')::DOUBLE[]) AS temperature_2m,
       unnest(json_extract(doc, '$.hourly.apparent_temperature')::DOUBLE[]) AS apparent_temperature,
       unnest(json_extract(doc, '$.hourly.relativehumidity_2m')::DOUBLE[]) AS relativehumidity_2m,
       unnest(json_extract(doc, '$.hourly.dewpoint_2m')::DOUBLE[]) AS dewpoint_2m,
       unnest(json_extract(doc, '$.hourly.precipitation')::DOUBLE[]) AS precipitation,
       unnest(json_extract(doc, '$.hourly.windspeed_10m')::DOUBLE[]) AS windspeed_10m,
       unnest(json_extract(doc, '$.hourly.windgusts_10m')::DOUBLE[]) AS windgusts_10m,
       unnest(json_extract(doc, '$.hourly.winddirection_10m')::DOUBLE[]) AS winddirection_10m,
       unnest(json_extract(doc, '$.hourly.pressure_msl')::DOUBLE[]) AS pressure_msl,
       unnest(json_extract(doc, '$.hourly.shortwave_radiation')::DOUBLE[]) AS shortwave_radiation,
       latitude, longitude, elevation, timezone, fetched_at AS _loaded_at
FROM (
    SELECT *, try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude, try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
           try_cast(doc ->> 'elevation' AS DOUBLE) AS elevation, doc ->> 'timezone' AS timezone
    FROM {{payloads}}
    WHERE sound
)
