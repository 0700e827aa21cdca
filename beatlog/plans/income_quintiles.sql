-- ZIP-level income per person in five equal-count groups.
WITH c AS (SELECT zip_code, average_household_size AS size FROM zip_census),
j AS (SELECT c.zip_code AS zip, c.size, i.estimated_median_income AS txt FROM c JOIN zip_income i ON c.zip_code = i.zip_code
      WHERE c.size IS NOT NULL AND c.size <> 0),
ipp AS (SELECT zip, TRY_CAST(trim(regexp_replace(txt, '[$,]', '', 'g')) AS DOUBLE) / size AS income_per_person FROM j),
q AS (SELECT income_per_person, ntile(5) OVER (ORDER BY income_per_person) AS quintile FROM ipp WHERE income_per_person IS NOT NULL)
SELECT quintile::INT AS quintile, count(*)::BIGINT AS zips, min(income_per_person) AS min_value, max(income_per_person) AS max_value
FROM q GROUP BY 1
