WITH c AS (SELECT dr_no, area, date_rptd FROM crimes_2010s UNION ALL SELECT dr_no, area, date_rptd FROM crimes_2020s),
r AS (SELECT dr_no, area, min(TRY_CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE)) AS opened
      FROM c GROUP BY ALL HAVING opened IS NOT NULL),
m AS (SELECT a.area, CAST(month AS DATE) AS month FROM (SELECT DISTINCT area FROM r) a,
      (SELECT unnest(generate_series(date_trunc('month', min(opened)), date_trunc('month', max(opened)), INTERVAL 1 MONTH)) AS month FROM r)),
u AS (SELECT dr_no, changed_at, min(status) AS status FROM status_updates GROUP BY ALL),
s AS (SELECT r.dr_no, r.area, m.month, date_trunc('month', r.opened) = m.month AS is_new,
             max_by(coalesce(u.status, 'solved'), u.changed_at) AS status
      FROM m JOIN r ON m.area = r.area AND r.opened < m.month + INTERVAL 1 MONTH
      LEFT JOIN u ON u.dr_no = r.dr_no AND u.changed_at < m.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT m.area, m.month, count(*) FILTER (is_new) AS opened,
       count(*) FILTER (s.dr_no IS NOT NULL AND (status IS NULL OR status IN ('IC', 'CC'))) AS unsolved
FROM m LEFT JOIN s ON m.area = s.area AND m.month = s.month GROUP BY ALL
