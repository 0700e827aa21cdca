WITH c AS (SELECT area, lat, lon, date_occ FROM crimes_2010s UNION ALL SELECT area, lat, lon, date_occ FROM crimes_2020s),
r AS (SELECT area, lat, lon, CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) AS day, count(*) AS n FROM c
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY ALL HAVING day IS NOT NULL),
k AS (SELECT r.area, r.lat, r.lon, r.day FROM r JOIN street_cameras s ON s.y BETWEEN lat - 0.001 AND lat + 0.001 AND installed_on <= day
      WHERE 12742 * asin(sqrt(least(1, sin(radians(y - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(y)) * sin(radians(x - lon) / 2) ** 2))) <= 0.1
      GROUP BY ALL)
SELECT r.area, year(r.day) AS occ_year, CAST(sum(n) AS BIGINT) AS reports,
       CAST(coalesce(sum(n) FILTER (k.area IS NOT NULL), 0) AS BIGINT) AS covered, covered / reports AS covered_share
FROM r LEFT JOIN k ON r.area = k.area AND r.lat = k.lat AND r.lon = k.lon AND r.day = k.day GROUP BY ALL
