-- Rows written per source; the dictionary keeps lines with a non-empty code.
SELECT 'crimes_2010s' AS source, count(*)::BIGINT AS rows_written FROM crimes_2010s
UNION ALL SELECT 'crimes_2020s', count(*) FROM crimes_2020s
UNION ALL SELECT 'police_stations', count(*) FROM police_stations
UNION ALL SELECT 'mo_code_lines', count(*) FROM mo_code_lines
  WHERE trim(CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END) <> ''
UNION ALL SELECT 'zip_census', count(*) FROM zip_census
UNION ALL SELECT 'zip_income', count(*) FROM zip_income
