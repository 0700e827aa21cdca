-- Both extracts as one table with their era.
SELECT *, 1 AS era FROM crimes_2010s UNION ALL SELECT *, 2 AS era FROM crimes_2020s
