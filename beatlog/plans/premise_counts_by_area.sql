-- Premises types ranked by reports within each area.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
c AS (SELECT area_name, premis_cd, premis_desc, count(*)::BIGINT AS reports FROM incidents GROUP BY 1, 2, 3)
SELECT *, (rank() OVER (PARTITION BY area_name ORDER BY reports DESC))::INT AS rank FROM c
