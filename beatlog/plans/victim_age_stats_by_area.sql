-- Known and unknown victim ages per area, mean and median of the known ones.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT area_name,
       count(CASE WHEN vict_age > 0 THEN 1 END)::BIGINT AS known_ages,
       count(CASE WHEN vict_age > 0 THEN NULL ELSE 1 END)::BIGINT AS unknown_ages,
       avg(CASE WHEN vict_age > 0 THEN vict_age END)::DOUBLE AS mean_age,
       quantile_cont(CASE WHEN vict_age > 0 THEN vict_age END, 0.5)::DOUBLE AS median_age
FROM incidents GROUP BY area_name
