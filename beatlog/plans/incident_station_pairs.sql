-- Located weapon incident rows paired with every station that has coordinates.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
l AS (SELECT value, strpos(value, ' ') AS sp FROM mo_code_lines),
d AS (SELECT trim(CASE WHEN sp = 0 THEN value ELSE substr(value, 1, sp - 1) END) AS code,
             CASE WHEN sp = 0 THEN NULL ELSE lower(substr(value, sp + 1)) END AS description FROM l),
wc AS (SELECT DISTINCT code FROM d WHERE code <> '' AND (description LIKE '%gun%' OR description LIKE '%weapon%')),
w AS (SELECT dr_no, lat, lon FROM incidents
      WHERE NOT coalesce(lat = 0 AND lon = 0, false) AND lat IS NOT NULL AND lon IS NOT NULL AND list_has_any(regexp_split_to_array(coalesce(mocodes, ''), '[^\p{L}\p{Nd}_]+'), (SELECT list(code) FROM wc)))
SELECT i.dr_no, i.lat, i.lon, s.division, 2 * 6371.0 * atan2(sqrt(least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2)))), sqrt(1 - least(1.0, greatest(0.0, pow(sin(radians(s.y - i.lat) / 2), 2) + cos(radians(i.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - i.lon) / 2), 2))))) AS km
FROM w i, police_stations s WHERE s.x IS NOT NULL AND s.y IS NOT NULL
