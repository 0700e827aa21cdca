-- Report numbers on more than one row, their distinct versions and statuses.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
v AS (SELECT *, count(*) AS n FROM incidents GROUP BY ALL)
SELECT dr_no, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []::VARCHAR[]) AS statuses
FROM v GROUP BY dr_no HAVING sum(n) > 1
