WITH judged AS (
    SELECT run_date, backfill_id, location_id, start_date, end_date, coalesce(try_no, 1)::INTEGER AS try_no, response_id,
           CASE WHEN response_id IS NULL THEN 'not_sent' WHEN status IS NULL THEN 'timeout'
                WHEN status >= 400 THEN 'http_error' WHEN NOT sound THEN 'bad_body' ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded', hours, 0) AS rows_loaded
    FROM {{backfill_plan}}
    JOIN backfill_runs USING (backfill_id)
    LEFT JOIN {{backfill_tries}} USING (backfill_id, location_id, start_date, end_date)
), tries AS (
    SELECT * FROM judged
    QUALIFY coalesce(
        try_no <= min(try_no) FILTER (outcome = 'loaded') OVER (PARTITION BY backfill_id, location_id, start_date), true)
), paused AS (
    SELECT *, CASE WHEN row_number() OVER queue = 1 THEN 0
                   WHEN lag([try_no, backfill_id, location_id]) OVER queue = [try_no, backfill_id, location_id] THEN 500
                   ELSE 1000 END AS pause
    FROM tries
    WINDOW queue AS (PARTITION BY run_date ORDER BY try_no, backfill_id, location_id, start_date)
)
SELECT run_date, backfill_id, location_id, start_date, end_date, try_no, (sum(pause) OVER queue)::BIGINT AS due_ms,
       response_id, outcome, rows_loaded, (sum(rows_loaded) OVER queue)::BIGINT AS rows_so_far
FROM paused
WINDOW queue AS (PARTITION BY run_date ORDER BY try_no, backfill_id, location_id, start_date)
