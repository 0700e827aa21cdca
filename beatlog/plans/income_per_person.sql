-- Income per person for each matching census and income row.
WITH c AS (SELECT zip_code, average_household_size AS size FROM zip_census),
j AS (SELECT c.zip_code AS zip, c.size, i.estimated_median_income AS txt FROM c JOIN zip_income i ON c.zip_code = i.zip_code
      WHERE c.size IS NOT NULL AND c.size <> 0),
ipp AS (SELECT zip, TRY_CAST(trim(regexp_replace(txt, '[$,]', '', 'g')) AS DOUBLE) / size AS income_per_person FROM j)
SELECT zip, income_per_person FROM ipp
