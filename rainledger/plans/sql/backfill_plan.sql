WITH RECURSIVE chunks AS (
    SELECT backfill_id, 1 AS chunk_no, first_day AS start_date, final_day
    FROM {{backfill_ranges}}
    WHERE first_day <= final_day
    UNION ALL
    SELECT backfill_id, chunk_no + 1, (start_date + INTERVAL 1 MONTH)::DATE, final_day
    FROM chunks WHERE start_date + INTERVAL 1 MONTH <= final_day
), selected AS (
    SELECT backfill_id, locations.* FROM (SELECT DISTINCT * FROM {{listed_names}}) JOIN locations ON nome = name
    UNION ALL
    SELECT backfill_id, locations.* FROM backfill_runs JOIN locations ON coalesce(localidades, '') = ''
)
SELECT backfill_id, location_id, chunk_no, start_date,
       least((start_date + INTERVAL 1 MONTH)::DATE - 1, final_day) AS end_date,
       concat('https://archive.weather.example/v1/archive',
              '?latitude=', regexp_replace(latitude::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1'),
              '&longitude=', regexp_replace(longitude::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1'),
              '&start_date=', start_date, '&end_date=', end_date,
              '&hourly=temperature_2m,apparent_temperature,relativehumidity_2m,dewpoint_2m,precipitation,',
              'windspeed_10m,windgusts_10m,winddirection_10m,pressure_msl,shortwave_radiation',
              '&timezone=America/Belem&wind_speed_unit=ms') AS url
FROM chunks JOIN selected USING (backfill_id)
