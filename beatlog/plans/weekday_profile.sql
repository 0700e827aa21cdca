-- Reports per ISO weekday of occurrence and offence class.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT isodow(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y'))::INT AS weekday, part_1_2,
       count(*)::BIGINT AS reports
FROM incidents GROUP BY 1, 2
