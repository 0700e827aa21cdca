-- Areas numbered per text year by solved share, ties by area name.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
y AS (
  SELECT split_part(regexp_extract(date_rptd, '^[^/]*/[^/]*/(.*)$', 1), ' ', 1) AS digits, *
  FROM incidents),
rates AS (
  SELECT CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS INT) END AS year, area_name,
         sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
  FROM y GROUP BY 1, 2)
SELECT year, area_name, solved_rate,
       (row_number() OVER (PARTITION BY year ORDER BY solved_rate DESC, area_name ASC))::INT AS position
FROM rates
