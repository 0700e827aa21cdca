WITH c AS (SELECT dr_no, rpt_dist_no, lat, lon, upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address,
                  coalesce(lat <> 0 AND lon <> 0, false) AS placed
           FROM (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)),
a AS (SELECT address, lat, lon FROM c WHERE placed AND address <> '' GROUP BY address, lat, lon
      QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lat, lon) = 1),
d AS (SELECT rpt_dist_no, avg(lat) AS lat, avg(lon) AS lon FROM c WHERE placed GROUP BY ALL)
SELECT c.dr_no, coalesce(a.lat, d.lat) AS lat, coalesce(a.lon, d.lon) AS lon,
       CASE WHEN a.lat IS NOT NULL THEN 'address' WHEN d.lat IS NOT NULL THEN 'district' END AS basis
FROM c LEFT JOIN a ON c.address = a.address LEFT JOIN d ON c.rpt_dist_no = d.rpt_dist_no WHERE NOT placed
