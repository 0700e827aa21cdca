-- Reports and distinct report numbers per occurrence year and area.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT year(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y'))::INT AS occ_year, area, area_name,
       count(*)::BIGINT AS reports, count(DISTINCT dr_no)::BIGINT AS incidents
FROM incidents GROUP BY 1, 2, 3
