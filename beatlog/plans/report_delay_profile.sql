-- Days from occurrence to report per area.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
d AS (
  SELECT area_name,
         date_diff('day', try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE,
                          try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE) AS delay
  FROM incidents)
SELECT area_name, count(*)::BIGINT AS reports, avg(delay)::DOUBLE AS mean_delay_days,
       max(delay)::INT AS max_delay_days, count(CASE WHEN delay > 30 THEN 1 END)::BIGINT AS late_reports
FROM d GROUP BY 1
