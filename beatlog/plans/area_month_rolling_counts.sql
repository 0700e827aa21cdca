-- Monthly reports per area and the trailing twelve-month total.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
m AS (
  SELECT area, date_trunc('month', try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y'))::DATE AS month,
         count(*)::BIGINT AS reports
  FROM incidents GROUP BY 1, 2)
SELECT a.area, a.month, a.reports,
       (SELECT sum(b.reports) FROM m b
        WHERE b.area = a.area AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month)::BIGINT AS reports_12m
FROM m a
