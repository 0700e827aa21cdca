-- Reports per hour of occurrence and offence class.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT floor(time_occ / 100)::INT AS hour, part_1_2, count(*)::BIGINT AS reports
FROM incidents GROUP BY 1, 2
