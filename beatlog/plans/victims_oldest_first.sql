-- Every incident row (the job orders them by victim age, oldest first).
SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s
