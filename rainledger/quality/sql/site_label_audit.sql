SELECT site.latitude, site.longitude, count(place.location_id) AS matches, min(place.location_id) AS location_id,
       coalesce(arg_min(label, place.location_id), 'Desconhecido') AS nome_localidade, row_count, sources
FROM (
    SELECT latitude, longitude, count(*) AS row_count, count(DISTINCT _source) AS sources FROM raw_hourly GROUP BY ALL
) AS site
LEFT JOIN locations AS place
  ON abs(site.latitude - place.latitude) < 0.05 AND abs(site.longitude - place.longitude) < 0.05
GROUP BY site.latitude, site.longitude, row_count, sources
