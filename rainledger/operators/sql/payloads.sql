-- Every recorded response with its parsed body, whether that is sound, and the length of its arrays.
WITH responses AS (
    SELECT 'daily' AS feed, response_id, fetched_at, status, body FROM daily_responses
    UNION ALL SELECT 'backfill', response_id, fetched_at, status, body FROM backfill_responses
    UNION ALL SELECT 'adhoc', response_id, fetched_at, status, body FROM adhoc_responses
), parsed AS (
    SELECT * EXCLUDE (body), (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM responses
), described AS (
    SELECT *,
           [member FOR member IN json_extract(doc, '$.hourly.*') IF json_type(member) <> 'NULL'] AS members,
           flatten([json_type(json_extract(doc, '$.hourly.' || name), '$[*]') FOR name IN [
               'temperature_2m', 'apparent_temperature', 'relativehumidity_2m', 'dewpoint_2m', 'precipitation',
               'windspeed_10m', 'windgusts_10m', 'winddirection_10m', 'pressure_msl', 'shortwave_radiation'
           ]]) || json_type(doc, ['$.latitude', '$.longitude', '$.elevation']) AS number_types,
           json_type(doc, '$.hourly.time[*]') || [json_type(doc, '$.timezone')] AS text_types
    FROM parsed
)
SELECT feed, response_id, fetched_at, status, doc,
       coalesce(json_type(doc) = 'OBJECT'
                AND coalesce(json_type(doc, '$.hourly'), 'NULL') IN ('OBJECT', 'NULL')
                AND list_has_all(['ARRAY'], [json_type(member) FOR member IN members])
                AND list_unique([json_array_length(member) FOR member IN members]) <= 1
                AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], number_types)
                AND list_has_all(['VARCHAR', 'NULL'], text_types), false) AS sound,
       coalesce(json_array_length(members[1]), 0)::BIGINT AS hours
FROM described
