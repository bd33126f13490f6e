SELECT *, ((SELECT count(*) FROM raw_hourly) + sum(rows_stored) OVER (ORDER BY run_date))::BIGINT AS bronze_total
FROM (
    SELECT run_date, state, sum(if(state = 'loaded', hours, 0))::BIGINT AS rows_stored
    FROM {{daily_run_answers}}
    GROUP BY run_date, state
)
