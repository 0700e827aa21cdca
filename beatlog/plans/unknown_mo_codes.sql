-- Tokens the dictionary does not list, with row counts and first report year.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
t AS (SELECT year(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y'))::INT AS year,
             unnest(list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\s+'), lambda x: x <> ''))) AS code
      FROM incidents),
l AS (SELECT value, strpos(value, ' ') AS sp FROM mo_code_lines),
dict AS (SELECT DISTINCT trim(CASE WHEN sp = 0 THEN value ELSE substr(value, 1, sp - 1) END) AS code FROM l)
SELECT code, count(*)::BIGINT AS reports, min(year)::INT AS first_year
FROM t WHERE code NOT IN (SELECT code FROM dict WHERE code <> '') GROUP BY code
