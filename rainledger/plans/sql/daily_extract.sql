WITH answers AS (
    SELECT run_date, location_id, response_id, attempt, doc
    FROM daily_responses JOIN {{payloads}} AS payload USING (response_id)
    WHERE feed = 'daily' AND attempt BETWEEN 1 AND 3 AND payload.status = 200 AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, location_id ORDER BY attempt, response_id) = 1
), requests AS (
    SELECT *, CASE WHEN response_id IS NULL THEN 'failed'
                   WHEN json(doc)::VARCHAR IN ('{}', '[]', '""', 'null', 'false')
                        OR try_cast(json(doc)::VARCHAR AS DOUBLE) = 0 THEN 'empty'
                   ELSE 'landed' END AS outcome
    FROM (SELECT DISTINCT run_date, location_id FROM daily_responses SEMI JOIN locations USING (location_id))
    LEFT JOIN answers USING (run_date, location_id)
)
SELECT run_date, location_id, run_date - 1 AS start_date, run_date AS end_date, outcome, response_id, attempt,
       CASE WHEN outcome <> 'landed' THEN 0 WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)
            ELSE 1 END::INTEGER AS records,
       bool_and(outcome <> 'failed') OVER (PARTITION BY run_date) AS run_ok
FROM requests
