-- Reports per normalised address and cross street.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address,
       upper(trim(regexp_replace(cross_street, '\s+', ' ', 'g'))) AS cross_street,
       count(*)::BIGINT AS reports
FROM incidents WHERE cross_street IS NOT NULL GROUP BY 1, 2
