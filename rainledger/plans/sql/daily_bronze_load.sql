SELECT hourly.* EXCLUDE (feed, response_id), 'meteo_' || nome AS _source
FROM {{daily_run_answers}}
JOIN (SELECT location_id, nome FROM locations) USING (location_id)
JOIN {{payload_rows}} AS hourly USING (response_id)
WHERE feed = 'daily' AND state = 'loaded'
