-- Dictionary lines split at the first space into code and lower-cased description.
WITH l AS (SELECT value, strpos(value, ' ') AS sp FROM mo_code_lines),
d AS (SELECT trim(CASE WHEN sp = 0 THEN value ELSE substr(value, 1, sp - 1) END) AS code,
             CASE WHEN sp = 0 THEN NULL ELSE lower(substr(value, sp + 1)) END AS description FROM l)
SELECT code, description FROM d WHERE code <> ''
