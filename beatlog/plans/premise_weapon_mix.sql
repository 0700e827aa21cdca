-- Reports, solved share and share of the premises' weapon reports per premises type and recorded weapon.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
c AS (SELECT premis_cd, premis_desc, weapon_used_cd, weapon_desc, count(*)::BIGINT AS reports,
             sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
      FROM incidents WHERE weapon_used_cd IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, reports / (sum(reports) OVER (PARTITION BY premis_cd, premis_desc))::DOUBLE AS premise_share FROM c
