-- Every area of each strictly read report year, ranked by solved share.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
rates AS (
  SELECT year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'))::INT AS year, area_name,
         sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
  FROM incidents GROUP BY 1, 2)
SELECT year, area_name, solved_rate,
       (rank() OVER (PARTITION BY year ORDER BY solved_rate DESC))::INT AS rank
FROM rates
