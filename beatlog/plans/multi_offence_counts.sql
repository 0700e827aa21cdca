-- Per primary offence code, reports listing further offence codes.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
n AS (SELECT crm_cd, (crm_cd_2 IS NOT NULL)::INT + (crm_cd_3 IS NOT NULL)::INT + (crm_cd_4 IS NOT NULL)::INT AS k FROM incidents)
SELECT crm_cd, count(*)::BIGINT AS reports, count(CASE WHEN k > 0 THEN 1 END)::BIGINT AS with_secondary,
       sum(k)::BIGINT AS secondary_codes
FROM n GROUP BY 1
