WITH RECURSIVE starts AS (
    SELECT backfill_id, first_day AS start_date, final_day FROM {{backfill_ranges}}
    UNION ALL
    SELECT backfill_id, (start_date + INTERVAL 1 MONTH)::DATE, final_day FROM starts WHERE start_date <= final_day
), chunked AS (
    SELECT backfill_id, count(*) FILTER (start_date <= final_day)::INTEGER AS chunks FROM starts GROUP BY ALL
), named AS (
    SELECT backfill_id, count(DISTINCT location_id) AS n
    FROM {{listed_names}} JOIN locations ON nome = name
    GROUP BY ALL
), planned AS (
    SELECT backfill_id, count(*) AS n FROM {{backfill_plan}} GROUP BY ALL
)
SELECT backfill_id, first_day, final_day AS last_day,
       if(localidades <> '', coalesce(named.n, 0), (SELECT count(*) FROM locations)) AS locations,
       chunks, coalesce(planned.n, 0) AS requests
FROM backfill_runs
JOIN {{backfill_ranges}} USING (backfill_id)
JOIN chunked USING (backfill_id)
LEFT JOIN named USING (backfill_id)
LEFT JOIN planned USING (backfill_id)
