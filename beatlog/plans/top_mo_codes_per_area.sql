-- The five most used MO tokens of each area.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
t AS (SELECT area_name,
             unnest(list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\s+'), lambda x: x <> ''))) AS code
      FROM incidents),
c AS (SELECT area_name, code, count(*)::BIGINT AS reports FROM t GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY area_name ORDER BY reports DESC, code ASC))::INT AS position FROM c)
SELECT * FROM r WHERE position <= 5
