WITH RECURSIVE links AS (
    SELECT a.location_id AS here, b.location_id AS there
    FROM locations AS a
    JOIN locations AS b
      ON a.location_id <> b.location_id AND abs(a.latitude - b.latitude) < 0.1 AND abs(a.longitude - b.longitude) < 0.1
), reached AS (
    SELECT location_id, location_id AS member FROM locations
    UNION
    SELECT location_id, there FROM reached JOIN links ON here = member
)
SELECT location_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE here = location_id) AS direct_overlaps
FROM reached
GROUP BY location_id
