-- Per station and report year, its area's located reports and those strictly nearer another station.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
i AS (SELECT row_number() OVER () AS rid, area, year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y'))::INT AS year,
             lat, lon FROM incidents
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
p AS (SELECT i.rid, i.area, i.year, s.prec,
             2 * 6371.0 * atan2(sqrt(least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)))),
                                sqrt(1 - least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2))))) AS km
      FROM i, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
r AS (SELECT rid, area, year, min(km) AS near_km, min(CASE WHEN prec = area THEN km END) AS own_km FROM p GROUP BY 1, 2, 3),
c AS (SELECT area, year, count(own_km)::BIGINT AS reports, count(CASE WHEN own_km > near_km THEN 1 END)::BIGINT AS nearer_other
      FROM r GROUP BY 1, 2 HAVING count(own_km) > 0)
SELECT s.division, c.year, c.reports, c.nearer_other, c.nearer_other / c.reports::DOUBLE AS nearer_other_share
FROM c JOIN police_stations s ON s.prec = c.area AND s.x IS NOT NULL AND s.y IS NOT NULL
