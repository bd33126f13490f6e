-- Every ordered pair of sites within 50 km by the haversine formula, each site with itself included.
WITH sites AS (SELECT DISTINCT latitude, longitude FROM {{usable_readings}})
SELECT a.latitude, a.longitude, b.latitude AS other_latitude, b.longitude AS other_longitude,
       2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))
               AS km
FROM sites AS a JOIN sites AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
WHERE km <= 50
