WITH RECURSIVE critical AS (
    SELECT mes, [latitude, longitude] AS site, rain_mm FROM {{covered_months}} WHERE rain_mm < 80
), links AS (
    SELECT mes, [latitude, longitude] AS here, site AS there
    FROM {{site_pairs}} JOIN critical ON site = [other_latitude, other_longitude]
), reached AS (
    SELECT mes, site AS origin, site FROM critical
    UNION
    SELECT reached.mes, origin, there FROM reached JOIN links ON links.mes = reached.mes AND here = site
)
SELECT mes, origin[1] AS latitude, origin[2] AS longitude, min(site)[1] AS region_latitude,
       min(site)[2] AS region_longitude,
       count(*) AS region_sites, sum(120 - rain_mm)::DECIMAL(18, 2) AS region_deficit_mm
FROM reached JOIN critical USING (mes, site)
GROUP BY mes, origin
