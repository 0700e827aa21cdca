-- Report numbers whose versions carry different statuses, per earliest report year and area.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
n AS (
  SELECT dr_no,
         count(DISTINCT status) + max((status IS NULL)::INT) AS statuses,
         min(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) AS any_open,
         max(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) AS any_solved,
         min(year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')))::INT AS year,
         min(area_name) AS area_name
  FROM incidents GROUP BY dr_no)
SELECT year, area_name, count(*)::BIGINT AS amended_reports,
       count(CASE WHEN any_open = 0 AND any_solved = 1 THEN 1 END)::BIGINT AS open_and_solved
FROM n WHERE statuses > 1 GROUP BY 1, 2
