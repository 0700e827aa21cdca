-- Solved share per area and report year, and its change from the year before.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
rates AS (
  SELECT area_name, year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y'))::INT AS year,
         sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
  FROM incidents GROUP BY 1, 2)
SELECT r.area_name, r.year, r.solved_rate, r.solved_rate - p.solved_rate AS rate_change
FROM rates r LEFT JOIN rates p ON p.area_name = r.area_name AND p.year = r.year - 1
