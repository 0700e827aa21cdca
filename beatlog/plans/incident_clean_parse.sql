-- Typed, cleaned rows of both extracts whose dates can be read.
WITH incidents AS (SELECT *, 1 AS era FROM crimes_2010s UNION ALL SELECT *, 2 AS era FROM crimes_2020s),
p AS (SELECT *, try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE AS r,
             try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE AS o FROM incidents)
SELECT dr_no, era::INT AS era, r AS reported_on,
       CASE WHEN time_occ >= 0 AND time_occ // 100 <= 23 AND time_occ % 100 <= 59
            THEN make_timestamp(year(o), month(o), day(o), time_occ // 100, time_occ % 100, 0.0) END AS occurred_at,
       area, crm_cd, upper(trim(status)) AS status,
       CASE WHEN vict_age > 0 THEN vict_age END AS vict_age,
       CASE WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) THEN NULL ELSE lat END AS lat,
       CASE WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) THEN NULL ELSE lon END AS lon
FROM p WHERE r IS NOT NULL AND o IS NOT NULL
