-- Reports per report year (date part) and area name over both extracts.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y'))::INT AS year, area_name,
       count(*)::BIGINT AS reports
FROM incidents GROUP BY 1, 2
