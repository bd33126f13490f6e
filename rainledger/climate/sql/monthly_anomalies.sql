WITH covered AS {{covered_months}}, compared AS (
    SELECT own.latitude, own.longitude, own.mes, own.rain_mm, count(peer.mes)::INTEGER AS peer_years,
           avg(peer.rain_mm)::DECIMAL(27, 9)::DECIMAL(18, 2) AS normal_mm,
           (count(*) FILTER (peer.rain_mm < own.rain_mm))::INTEGER AS drier_years
    FROM covered AS own
    LEFT JOIN covered AS peer
      ON peer.latitude = own.latitude AND peer.longitude = own.longitude
     AND month(peer.mes) = month(own.mes) AND peer.mes <> own.mes
    GROUP BY own.latitude, own.longitude, own.mes, own.rain_mm
)
SELECT * EXCLUDE (drier_years), (rain_mm - normal_mm)::DECIMAL(18, 2) AS anomaly_mm,
       if(normal_mm > 0, 100 * rain_mm / normal_mm, NULL)::DECIMAL(27, 9)::DECIMAL(18, 1) AS percent_of_normal,
       drier_years
FROM compared
