-- Incident rows with a whole-token weapon MO code, not at exactly (0, 0).
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
l AS (SELECT value, strpos(value, ' ') AS sp FROM mo_code_lines),
d AS (SELECT trim(CASE WHEN sp = 0 THEN value ELSE substr(value, 1, sp - 1) END) AS code,
             CASE WHEN sp = 0 THEN NULL ELSE lower(substr(value, sp + 1)) END AS description FROM l),
wc AS (SELECT DISTINCT code FROM d WHERE code <> '' AND (description LIKE '%gun%' OR description LIKE '%weapon%'))
SELECT dr_no, lat, lon FROM incidents
WHERE NOT coalesce(lat = 0 AND lon = 0, false) AND list_has_any(regexp_split_to_array(coalesce(mocodes, ''), '[^\p{L}\p{Nd}_]+'), (SELECT list(code) FROM wc))
