WITH c AS (SELECT dr_no, area, crm_cd, status FROM crimes_2010s UNION ALL SELECT dr_no, area, crm_cd, status FROM crimes_2020s),
u AS (SELECT dr_no, changed_at, status FROM status_updates
      QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, status NULLS LAST) = 1)
SELECT c.dr_no, area, crm_cd, CASE WHEN u.dr_no IS NULL THEN c.status ELSE u.status END AS status,
       changed_at AS status_changed_at
FROM c LEFT JOIN u ON c.dr_no = u.dr_no
