-- Solved share of all reports per victim age band.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT age_group, reports, solved, solved / reports::DOUBLE AS solved_rate
FROM (
  SELECT CASE WHEN vict_age < 18 THEN 'Children < 18'
              WHEN vict_age <= 24 THEN 'Young Adults: 18-24'
              WHEN vict_age <= 64 THEN 'Adults: 25-64'
              ELSE 'Elderly > 65' END AS age_group,
         count(*)::BIGINT AS reports,
         sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END)::BIGINT AS solved
  FROM incidents GROUP BY 1)
