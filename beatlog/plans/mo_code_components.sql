-- Families of MO tokens linked by at least two shared rows, labelled by their smallest token.
WITH RECURSIVE incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
r AS (SELECT row_number() OVER () AS rid,
             list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\s+'), lambda x: x <> '')) AS codes
      FROM incidents),
t AS (SELECT rid, unnest(codes) AS code FROM r),
links AS (SELECT a.code AS a, b.code AS b FROM t a JOIN t b ON a.rid = b.rid AND a.code < b.code
          GROUP BY 1, 2 HAVING count(*) >= 2),
e AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
  SELECT DISTINCT code, code FROM t
  UNION
  SELECT reach.node, e.b FROM reach JOIN e ON reach.other = e.a)
SELECT node AS code, min(other) AS component FROM reach GROUP BY node
