WITH feeds AS (
    SELECT feed, count(*) AS feed_payloads FROM {{payloads}}
    WHERE status = 200 AND json_type(doc, '$.hourly') = 'OBJECT'
    GROUP BY feed
)
SELECT feed, variable, coalesce(members.unit, '') AS unit, count(*) AS payloads, feed_payloads,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       variable IN ('time', 'temperature_2m', 'apparent_temperature', 'relativehumidity_2m', 'dewpoint_2m',
                    'precipitation', 'windspeed_10m', 'windgusts_10m', 'winddirection_10m', 'pressure_msl',
                    'shortwave_radiation') AS in_bronze
FROM {{hourly_members}} AS members JOIN feeds USING (feed)
GROUP BY ALL
