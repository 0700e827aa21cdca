-- Reports per area and occurrence month, without rows reported more than 30 days late.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
d AS (SELECT area_name, try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE AS o,
             try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE AS r FROM incidents)
SELECT area_name, date_trunc('month', o)::DATE AS month, count(*)::BIGINT AS reports
FROM d WHERE NOT coalesce(date_diff('day', o, r) > 30, false) GROUP BY 1, 2
