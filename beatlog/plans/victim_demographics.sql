-- Reports per victim sex and descent, with the share of all rows.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT vict_sex, vict_descent, count(*)::BIGINT AS reports,
       count(*) / (SELECT count(*) FROM incidents)::DOUBLE AS share
FROM incidents GROUP BY 1, 2
