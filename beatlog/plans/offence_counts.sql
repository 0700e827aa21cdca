-- Reports and solved share per offence code and exact offence text.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT crm_cd, crm_cd_desc, count(*)::BIGINT AS reports,
       sum(CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END) / count(*)::DOUBLE AS solved_rate
FROM incidents GROUP BY 1, 2
