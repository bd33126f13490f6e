SELECT backfill_id,
       CASE WHEN coalesce(data_inicio, '') = '' THEN (run_date - 1 - INTERVAL 2 YEAR)::DATE
            WHEN regexp_full_match(data_inicio, '\d{4}-\d\d-\d\d') THEN try_cast(data_inicio AS DATE) END AS first_day,
       CASE WHEN coalesce(data_fim, '') = '' THEN run_date - 1
            WHEN regexp_full_match(data_fim, '\d{4}-\d\d-\d\d') THEN try_cast(data_fim AS DATE) END AS final_day
FROM backfill_runs
