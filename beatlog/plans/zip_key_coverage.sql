-- ZIP codes of the census and income tables and which of them has each.
WITH z AS (SELECT zip_code FROM zip_census UNION SELECT zip_code FROM zip_income)
SELECT z.zip_code,
       z.zip_code IN (SELECT zip_code FROM zip_census) AS in_census,
       (SELECT count(*) FROM zip_income i WHERE i.zip_code = z.zip_code)::BIGINT AS income_rows,
       z.zip_code IN (SELECT zip_code FROM zip_census) AND z.zip_code IN (SELECT zip_code FROM zip_income) AS joined
FROM z
