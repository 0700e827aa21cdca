-- Rows using each MO token and whether the dictionary lists it.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
t AS (SELECT unnest(list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\s+'), lambda x: x <> ''))) AS code
      FROM incidents),
l AS (SELECT value, strpos(value, ' ') AS sp FROM mo_code_lines),
dict AS (SELECT DISTINCT trim(CASE WHEN sp = 0 THEN value ELSE substr(value, 1, sp - 1) END) AS code FROM l)
SELECT t.code, count(*)::BIGINT AS reports, (t.code IN (SELECT code FROM dict WHERE code <> '')) AS in_dictionary
FROM t GROUP BY t.code
