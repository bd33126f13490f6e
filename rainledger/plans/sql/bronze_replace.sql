WITH old_rows AS (
    SELECT _source, count(*) AS n FROM raw_hourly GROUP BY ALL
), new_rows AS (
    SELECT _source, count(*) AS n, max(_loaded_at) AS last_loaded_at
    FROM (FROM {{daily_bronze_load}} UNION ALL FROM {{backfill_load}} UNION ALL FROM {{adhoc_ingest}})
    GROUP BY ALL
)
SELECT _source, coalesce(old_rows.n, 0) AS rows_before, coalesce(new_rows.n, 0) AS rows_after, last_loaded_at
FROM old_rows FULL JOIN new_rows USING (_source)
