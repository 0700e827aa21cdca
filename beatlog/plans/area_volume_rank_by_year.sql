-- Areas ranked by report count within each strictly read report year.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
counts AS (
  SELECT year(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'))::INT AS year, area_name, count(*)::BIGINT AS reports
  FROM incidents GROUP BY 1, 2)
SELECT year, area_name, reports,
       (rank() OVER (PARTITION BY year ORDER BY reports DESC))::INT AS rank,
       reports / (sum(reports) OVER (PARTITION BY year))::DOUBLE AS share
FROM counts
