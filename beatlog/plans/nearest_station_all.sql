-- Nearest station per report number over its located rows.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
p AS (SELECT i.dr_no, s.division, 2 * 6371.0 * atan2(sqrt(least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)))), sqrt(1 - least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2))))) AS km
      FROM incidents i, police_stations s
      WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL AND NOT (i.lat = 0 AND i.lon = 0)
        AND s.x IS NOT NULL AND s.y IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY km, division) AS rn FROM p)
SELECT dr_no, division, km AS km FROM r WHERE rn = 1
