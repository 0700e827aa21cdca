-- Rows containing both codes of each pair of different MO tokens.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
r AS (SELECT row_number() OVER () AS rid,
             list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\s+'), lambda x: x <> '')) AS codes
      FROM incidents),
t AS (SELECT rid, unnest(codes) AS code FROM r)
SELECT a.code AS code_a, b.code AS code_b, count(*)::BIGINT AS reports
FROM t a JOIN t b ON a.rid = b.rid AND a.code < b.code
GROUP BY 1, 2
