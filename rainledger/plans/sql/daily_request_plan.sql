SELECT run_date, location_id, run_date - 1 AS start_date, run_date AS end_date,
       concat('https://archive.weather.example/v1/archive',
              '?latitude=', regexp_replace(latitude::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1'),
              '&longitude=', regexp_replace(longitude::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1'),
              '&start_date=', start_date, '&end_date=', end_date,
              '&hourly=temperature_2m,apparent_temperature,relativehumidity_2m,dewpoint_2m,precipitation,',
              'windspeed_10m,windgusts_10m,winddirection_10m,pressure_msl,shortwave_radiation',
              '&timezone=America/Belem&wind_speed_unit=ms') AS url
FROM (SELECT *, unnest((SELECT list(DISTINCT run_date) FROM daily_responses)) AS run_date FROM locations)
