WITH c AS (SELECT dr_no, area FROM crimes_2010s UNION SELECT dr_no, area FROM crimes_2020s),
u AS (SELECT dr_no, status FROM status_updates
      QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, status NULLS LAST) = 1)
SELECT area, count(*) AS reports, count(*) FILTER (u.dr_no IS NULL OR status IN ('IC', 'CC')) AS unsolved
FROM c LEFT JOIN u ON c.dr_no = u.dr_no GROUP BY ALL
