-- Areas ranked by solved share per strictly read report year and offence class.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
rates AS (
  SELECT year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'))::INT AS year, part_1_2, area_name,
         count(*)::BIGINT AS reports,
         sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
  FROM incidents GROUP BY 1, 2, 3)
SELECT year, part_1_2, area_name, reports, solved_rate,
       (rank() OVER (PARTITION BY year, part_1_2 ORDER BY solved_rate DESC))::INT AS rank
FROM rates
