-- Each day replays all of its site's earlier days from a full reserve, in hundredths of a millimetre.
WITH listed AS (
    SELECT *, list((rain_mm * 100)::BIGINT - 400) OVER (PARTITION BY latitude, longitude ORDER BY data_medicao) AS nets
    FROM {{complete_days}}
), levels AS (
    SELECT * EXCLUDE (nets),
           (list_reduce([10000] || nets[:-2], lambda reserve, net: least(greatest(reserve + net, 0), 10000))
               + nets[-1]) * 0.01 AS level
    FROM listed
)
SELECT * EXCLUDE (level), least(greatest(level, 0), 100)::DECIMAL(18, 2) AS storage_mm,
       greatest(level - 100, 0)::DECIMAL(18, 2) AS surplus_mm, greatest(-level, 0)::DECIMAL(18, 2) AS deficit_mm
FROM levels
