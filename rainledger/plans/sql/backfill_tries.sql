-- The responses to each backfill request, numbered in the order they were fetched.
SELECT backfill_id, location_id, start_date, end_date, response_id, payload.status, sound, hours,
       row_number() OVER (PARTITION BY backfill_id, location_id, start_date, end_date
                          ORDER BY payload.fetched_at, response_id) AS try_no
FROM backfill_responses JOIN {{payloads}} AS payload USING (response_id)
WHERE feed = 'backfill'
