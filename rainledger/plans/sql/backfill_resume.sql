WITH successes AS (
    SELECT backfill_id, location_id, start_date, end_date, min(try_no) AS loaded_on, arg_min(hours, try_no) AS hours
    FROM {{backfill_tries}}
    WHERE status < 400 AND sound
    GROUP BY backfill_id, location_id, start_date, end_date
), requests AS (
    SELECT * FROM {{backfill_plan}} LEFT JOIN successes USING (backfill_id, location_id, start_date, end_date)
)
SELECT backfill_id, count(location_id) AS planned,
       count(*) FILTER (loaded_on = 1) AS loaded_first, count(*) FILTER (loaded_on > 1) AS loaded_on_restart,
       count(location_id) - count(loaded_on) AS still_owed, coalesce(sum(hours), 0)::BIGINT AS rows_loaded
FROM backfill_runs LEFT JOIN requests USING (backfill_id)
GROUP BY backfill_id
