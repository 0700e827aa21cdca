-- Every row of both extracts with its era.
SELECT *, 1 AS era FROM crimes_2010s UNION ALL SELECT *, 2 AS era FROM crimes_2020s
