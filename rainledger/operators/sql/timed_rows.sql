-- Bronze rows with their wall-clock time, which is null where the text cannot be read.
SELECT *,
       CASE WHEN regexp_full_match("time", '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN try_cast(rpad("time", 19, ':00') AS TIMESTAMP) END AS medido_em
FROM raw_hourly
