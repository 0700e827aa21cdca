-- One row per MO token of each incident row.
WITH incidents AS (SELECT * FROM crimes_2010s UNION ALL SELECT * FROM crimes_2020s),
t AS (SELECT dr_no, list_filter(regexp_split_to_array(coalesce(mocodes, ''), '\s+'), lambda x: x <> '') AS codes FROM incidents)
SELECT dr_no, i::INT AS position, codes[i] AS code
FROM t, range(1, len(codes) + 1) r(i)
