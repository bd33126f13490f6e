-- Each member of the hourly object of each successful response, with its unit.
WITH members AS (
    SELECT feed, response_id, fetched_at, json_extract(doc, '$.hourly_units') AS units,
           unnest(json_keys(doc, '$.hourly')) AS variable, unnest(json_extract(doc, '$.hourly.*')) AS member
    FROM {{payloads}}
    WHERE status = 200 AND json_type(doc, '$.hourly') = 'OBJECT'
), looked_up AS (
    SELECT * EXCLUDE (units), json_extract(units, '$.*')[list_position(json_keys(units), variable)] AS given
    FROM members
)
SELECT * EXCLUDE (given), CASE WHEN json_type(given) = 'VARCHAR' THEN json_extract_string(given, '$') END AS unit
FROM looked_up
