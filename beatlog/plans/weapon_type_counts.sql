-- Reports and solved share per recorded weapon.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT weapon_used_cd, weapon_desc, count(*)::BIGINT AS reports,
       sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
FROM incidents WHERE weapon_used_cd IS NOT NULL GROUP BY 1, 2
