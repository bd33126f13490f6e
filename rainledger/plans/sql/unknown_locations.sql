SELECT backfill_id, name, count(*) AS mentions
FROM {{listed_names}}
WHERE name NOT IN (SELECT nome FROM locations)
GROUP BY ALL
