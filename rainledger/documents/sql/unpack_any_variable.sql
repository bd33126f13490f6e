WITH members AS (
    SELECT *, max(json_array_length(member)) OVER response AS hours FROM {{hourly_members}}
    WHERE feed = 'adhoc'
    WINDOW response AS (PARTITION BY response_id)
    QUALIFY bool_and(coalesce(json_type(member), 'NULL') IN ('ARRAY', 'NULL')) OVER response
        AND count(DISTINCT json_array_length(member)) FILTER (json_type(member) = 'ARRAY') OVER response = 1
), elements AS (
    SELECT response_id, variable, unit, unnest(range(1, hours::INTEGER + 1))::INTEGER AS hour_no,
           unnest(json_extract(member, '$[*]')) AS element
    FROM members
), times AS (
    SELECT response_id, hour_no, json_extract_string(element, '$') AS "time"
    FROM elements
    WHERE variable = 'time' AND json_type(element) = 'VARCHAR'
)
SELECT response_id, variable, hour_no, "time",
       CASE WHEN json_type(element) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN element::DOUBLE END AS value, unit
FROM elements LEFT JOIN times USING (response_id, hour_no)
WHERE variable <> 'time'
