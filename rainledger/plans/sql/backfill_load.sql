SELECT hourly.* EXCLUDE (feed, response_id), 'meteo_' || nome || '_backfill' AS _source
FROM {{backfill_outcomes}}
JOIN (SELECT location_id, nome FROM locations) USING (location_id)
JOIN {{payload_rows}} AS hourly USING (response_id)
WHERE feed = 'backfill' AND outcome = 'loaded'
