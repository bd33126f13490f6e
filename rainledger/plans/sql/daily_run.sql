WITH grown AS (SELECT * FROM raw_hourly UNION ALL BY NAME SELECT * FROM {{daily_bronze_load}})
SELECT * FROM (WITH raw_hourly AS (SELECT * FROM grown) SELECT * FROM {{monthly_water_report}})
