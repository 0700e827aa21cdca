WITH c AS (SELECT dr_no, crm_cd, date_rptd FROM crimes_2010s UNION ALL SELECT dr_no, crm_cd, date_rptd FROM crimes_2020s),
r AS (SELECT dr_no, crm_cd, min(TRY_CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE)) AS reported
      FROM c GROUP BY ALL HAVING reported IS NOT NULL),
s AS (SELECT dr_no, CAST(min(changed_at) AS DATE) AS solved_on FROM status_updates
      WHERE status IS NULL OR status NOT IN ('IC', 'CC') GROUP BY ALL),
d AS (SELECT crm_cd, solved_on - reported AS days FROM r LEFT JOIN s ON r.dr_no = s.dr_no)
SELECT crm_cd, count(*) AS reports, count(days) AS solved, count(*) FILTER (days <= 30) AS solved_30d,
       count(*) FILTER (days <= 365) AS solved_365d, CAST(median(days) AS DOUBLE) AS median_days
FROM d GROUP BY ALL
