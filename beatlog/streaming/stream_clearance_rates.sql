-- Reports, solved reports and solved share per report year and area name.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y'))::INT AS year, area_name,
       count(*)::BIGINT AS reports,
       sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END)::BIGINT AS solved,
       sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
FROM incidents GROUP BY 1, 2
