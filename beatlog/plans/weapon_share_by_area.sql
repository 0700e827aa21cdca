-- Per area, the share of reports with a weapon code and their solved share.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
l AS (SELECT value, strpos(value, ' ') AS sp FROM mo_code_lines),
d AS (SELECT trim(CASE WHEN sp = 0 THEN value ELSE substr(value, 1, sp - 1) END) AS code,
             CASE WHEN sp = 0 THEN NULL ELSE lower(substr(value, sp + 1)) END AS description FROM l),
wc AS (SELECT DISTINCT code FROM d WHERE code <> '' AND (description LIKE '%gun%' OR description LIKE '%weapon%')),
m AS (SELECT area_name, coalesce(list_has_any(regexp_split_to_array(coalesce(mocodes, ''), '[^\p{L}\p{Nd}_]+'), (SELECT list(code) FROM wc)), false) AS weapon,
             CASE WHEN status IN ('IC', 'CC') THEN 0 ELSE 1 END AS solved FROM incidents)
SELECT area_name, count(*)::BIGINT AS reports, count(CASE WHEN weapon THEN 1 END)::BIGINT AS weapon_reports,
       count(CASE WHEN weapon THEN 1 END) / count(*)::DOUBLE AS weapon_share,
       sum(CASE WHEN weapon THEN solved END) / nullif(count(CASE WHEN weapon THEN 1 END), 0)::DOUBLE AS weapon_solved_rate
FROM m GROUP BY 1
