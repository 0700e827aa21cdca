-- Aggravated-assault victims per offence text and age band.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
SELECT crm_cd_desc,
       CASE WHEN vict_age < 18 THEN 'Children < 18'
            WHEN vict_age <= 24 THEN 'Young Adults: 18-24'
            WHEN vict_age <= 64 THEN 'Adults: 25-64'
            ELSE 'Elderly > 65' END AS age_group,
       count(*)::BIGINT AS count
FROM incidents
WHERE crm_cd_desc LIKE '%AGGRAVATED ASSAULT%'
GROUP BY 1, 2
