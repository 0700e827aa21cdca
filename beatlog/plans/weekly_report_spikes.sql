WITH c AS (SELECT area, crm_cd, date_rptd FROM crimes_2010s UNION ALL SELECT area, crm_cd, date_rptd FROM crimes_2020s),
d AS (SELECT area, crm_cd, CAST(date_trunc('week', try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')) AS DATE) AS monday FROM c),
w AS (SELECT area, crm_cd, monday AS week, count(*) AS reports FROM d WHERE monday IS NOT NULL GROUP BY area, crm_cd, monday),
u AS (SELECT a.area, a.crm_cd, a.week, a.reports, coalesce(sum(b.reports), 0) / 52 AS usual
      FROM w a LEFT JOIN w b ON a.area = b.area AND a.crm_cd = b.crm_cd AND b.week < a.week AND b.week >= a.week - 364
      GROUP BY a.area, a.crm_cd, a.week, a.reports)
SELECT area, crm_cd, week, reports, usual FROM u
WHERE reports >= 3 AND reports > usual + 3 * sqrt(usual) AND week >= (SELECT min(week) FROM w) + 364
