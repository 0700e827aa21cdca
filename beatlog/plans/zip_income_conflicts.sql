-- ZIP codes on several income rows, with the spread of their incomes.
WITH v AS (SELECT zip_code, TRY_CAST(trim(regexp_replace(estimated_median_income, '[\$,]', '', 'g')) AS DOUBLE) AS income
           FROM zip_income)
SELECT zip_code, count(*)::BIGINT AS rows, count(DISTINCT income)::BIGINT AS distinct_incomes,
       min(income) AS min_income, max(income) AS max_income
FROM v GROUP BY zip_code HAVING count(*) > 1
