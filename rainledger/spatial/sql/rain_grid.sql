WITH covered AS {{covered_months}}, node_rows AS (
    SELECT latitude, longitude, unnest(range((latitude * 4)::BIGINT - 3, (latitude * 4)::BIGINT + 4)) / 4 AS north
    FROM (SELECT DISTINCT latitude, longitude FROM covered)
), nodes AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(north - latitude) / 2) ^ 2
                  + cos(radians(latitude)) * cos(radians(north)) * sin(radians(east - longitude) / 2) ^ 2))) AS km
    FROM (SELECT *, unnest(range(-720, 720)) / 4 AS east FROM node_rows WHERE abs(north) <= 90)
)
SELECT north::DECIMAL(5, 2) AS node_latitude, east::DECIMAL(5, 2) AS node_longitude, mes, count(*) AS sites,
       sum(covered.rain_mm / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS rain_mm
FROM nodes JOIN covered USING (latitude, longitude)
WHERE km <= 50
GROUP BY ALL
