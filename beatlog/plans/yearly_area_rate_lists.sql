-- Per strictly read report year, every area with its solved share, best first.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
rates AS (
  SELECT year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'))::INT AS year, area_name,
         sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
  FROM incidents GROUP BY 1, 2)
SELECT year, list({'area_name': area_name, 'solved_rate': solved_rate} ORDER BY solved_rate DESC, area_name ASC) AS areas
FROM rates GROUP BY year
