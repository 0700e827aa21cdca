-- Both extracts without exact repeats.
SELECT DISTINCT * FROM (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s)
