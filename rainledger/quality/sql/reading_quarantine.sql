SELECT * EXCLUDE (medido_em),
       concat_ws(',',
           if(medido_em IS NULL, 'time', NULL),
           if(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, NULL, 'site'),
           if(NOT isnan(temperature_2m) AND (temperature_2m < -90 OR temperature_2m > 60), 'temperature', NULL),
           if(NOT isnan(relativehumidity_2m) AND relativehumidity_2m NOT BETWEEN 0 AND 100, 'humidity', NULL),
           if(NOT isnan(dewpoint_2m) AND dewpoint_2m > temperature_2m, 'dewpoint', NULL),
           if(precipitation < 0, 'rain', NULL),
           if(least(windspeed_10m, windgusts_10m) < 0, 'wind', NULL),
           if(NOT isnan(winddirection_10m) AND (winddirection_10m < 0 OR winddirection_10m > 360), 'direction', NULL),
           if(shortwave_radiation < 0, 'radiation', NULL)) AS reasons
FROM {{timed_rows}}
WHERE reasons <> ''
