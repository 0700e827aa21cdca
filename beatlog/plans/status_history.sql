-- The status is looked up at every moment at which it could change.
WITH r AS (SELECT dr_no, CAST(min(TRY_CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE)) AS TIMESTAMP) AS opened
           FROM (SELECT dr_no, date_rptd FROM crimes_2010s UNION ALL SELECT dr_no, date_rptd FROM crimes_2020s)
           GROUP BY ALL HAVING opened IS NOT NULL),
u AS (SELECT dr_no, changed_at, min(status) AS status FROM status_updates GROUP BY ALL),
t AS (SELECT dr_no, opened AS moment FROM r
      UNION SELECT dr_no, changed_at FROM u JOIN r USING (dr_no) WHERE changed_at > opened),
s AS (SELECT t.dr_no, t.moment, CASE WHEN u.dr_no IS NULL THEN 'IC' ELSE u.status END AS status
      FROM t ASOF LEFT JOIN u ON t.dr_no = u.dr_no AND t.moment >= u.changed_at),
p AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS turns
      FROM s WINDOW w AS (PARTITION BY dr_no ORDER BY moment))
SELECT dr_no, status, moment AS valid_from, lead(moment) OVER (PARTITION BY dr_no ORDER BY moment) AS valid_to
FROM p WHERE turns
