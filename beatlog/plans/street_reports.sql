WITH c AS (SELECT location, cross_street FROM crimes_2010s UNION ALL SELECT location, cross_street FROM crimes_2020s),
n AS (SELECT upper(trim(regexp_replace(location, '\s+', ' ', 'g'))) AS address,
             upper(trim(regexp_replace(cross_street, '\s+', ' ', 'g'))) AS street FROM c),
s AS (SELECT street, count(*) AS at_crossing FROM n WHERE street <> '' GROUP BY ALL),
a AS (SELECT address, count(*) AS reports FROM n WHERE address IS NOT NULL GROUP BY ALL)
SELECT street, CAST(coalesce(sum(a.reports), 0) AS BIGINT) AS on_street, any_value(at_crossing) AS at_crossing
FROM s LEFT JOIN a ON contains(address, street)
  AND regexp_matches(address, '(^|[^\pL\p{Nd}_])' || regexp_escape(street) || '($|[^\pL\p{Nd}_])')
GROUP BY street
