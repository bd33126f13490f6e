SELECT * EXCLUDE (feed, response_id), 'meteo' AS _source
FROM {{payload_rows}}
WHERE feed = 'adhoc' AND response_id IN (SELECT response_id FROM adhoc_responses WHERE status = 200)
