-- Every daily request with the state of its run and the hours in its answer.
SELECT request.*, hours,
       CASE WHEN NOT run_ok THEN 'fetch_failed'
            WHEN bool_or(outcome = 'landed' AND NOT sound) OVER (PARTITION BY run_date) THEN 'load_failed'
            ELSE 'loaded' END AS state
FROM {{daily_extract}} AS request
LEFT JOIN (SELECT * FROM {{payloads}} WHERE feed = 'daily') USING (response_id)
