WITH distances AS (
    SELECT location_id, b.latitude, b.longitude,
           round(2000 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))
               ::INTEGER AS distance_m
    FROM locations AS a
    JOIN (SELECT DISTINCT latitude, longitude FROM {{usable_readings}}) AS b
      ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
)
SELECT location_id,
       (row_number() OVER (PARTITION BY location_id ORDER BY distance_m, latitude, longitude))::INTEGER AS place,
       latitude, longitude, distance_m
FROM distances
WHERE distance_m <= 50000
QUALIFY place <= 3
