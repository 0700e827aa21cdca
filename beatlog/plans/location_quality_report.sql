-- Per area, reports with missing, half-zero or overlong location data.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT area_name, count(*)::BIGINT AS reports,
       count(CASE WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) THEN 1 END)::BIGINT AS missing_location,
       count(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND ((lat = 0) <> (lon = 0)) THEN 1 END)::BIGINT AS one_zero,
       count(CASE WHEN length(location) > 100 THEN 1 END)::BIGINT AS long_location
FROM incidents GROUP BY 1
