WITH c AS (SELECT CAST(trunc(CAST(lat AS DECIMAL(20, 10)) * 1000) AS INT) AS lat_cell,
                  CAST(trunc(CAST(lon AS DECIMAL(20, 10)) * 1000) AS INT) AS lon_cell, count(*) AS reports
           FROM (SELECT lat, lon FROM crimes_2010s UNION ALL SELECT lat, lon FROM crimes_2020s)
           WHERE lat <> 0 AND lon <> 0 GROUP BY ALL),
g AS (SELECT count(*)::DOUBLE AS n, avg(reports) AS m, stddev_pop(reports) AS s FROM c),
k AS (SELECT a.lat_cell, a.lon_cell, a.reports, sum(b.reports)::BIGINT AS nearby, count(*)::DOUBLE AS k
      FROM c a JOIN c b ON b.lat_cell BETWEEN a.lat_cell - 5 AND a.lat_cell + 5
                       AND b.lon_cell BETWEEN a.lon_cell - 5 AND a.lon_cell + 5 GROUP BY ALL)
SELECT lat_cell, lon_cell, reports, nearby,
       CASE WHEN n > 1 THEN (nearby - m * k) / nullif(s * sqrt((n * k - k * k) / (n - 1)), 0) END AS z
FROM k, g
