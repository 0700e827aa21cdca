-- Per area, mean km of located reports to the own station and how often it is nearest.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
i AS (SELECT row_number() OVER () AS rid, area, lat, lon FROM incidents
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
p AS (SELECT i.rid, i.area, s.prec, 2 * 6371.0 * atan2(sqrt(least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)))), sqrt(1 - least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2))))) AS km
      FROM i, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL),
per_row AS (SELECT rid, area, min(km) AS near_km, min(CASE WHEN prec = area THEN km END) AS own_km FROM p GROUP BY rid, area)
SELECT i.area, count(*)::BIGINT AS located_reports, avg(own_km) AS own_station_km,
       count(CASE WHEN own_km <= near_km THEN 1 END)::BIGINT AS own_is_nearest
FROM i LEFT JOIN per_row USING (rid, area) GROUP BY i.area
