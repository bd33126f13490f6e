SELECT backfill_id, location_id, start_date, end_date, response_id, status,
       CASE WHEN response_id IS NULL THEN 'not_sent' WHEN status IS NULL THEN 'timeout'
            WHEN status >= 400 THEN 'http_error' WHEN NOT sound THEN 'bad_body' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', hours, 0) AS rows_loaded
FROM {{backfill_plan}}
LEFT JOIN (SELECT * FROM {{backfill_tries}} WHERE try_no = 1) USING (backfill_id, location_id, start_date, end_date)
