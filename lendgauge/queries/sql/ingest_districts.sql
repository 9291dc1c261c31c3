WITH trimmed AS (
    SELECT a1, nullif(regexp_replace(COLUMNS(* EXCLUDE (a1)), '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g'), '')
    FROM raw_districts
)
SELECT a1 AS district_id, a2 AS district_name, a3 AS region_name,
       try_cast(regexp_extract(a4, '^-?[0-9]+$') AS INT) AS inhabitants,
       try_cast(regexp_extract(a11, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(10, 2)) AS avg_salary,
       try_cast(regexp_extract(a12, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(5, 2)) AS unemployment_95,
       try_cast(regexp_extract(a13, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(5, 2)) AS unemployment_96,
       try_cast(regexp_extract(a14, '^-?[0-9]+$') AS INT) AS entrepreneurs_per_1000,
       try_cast(regexp_extract(a15, '^-?[0-9]+$') AS INT) AS crimes_95,
       try_cast(regexp_extract(a16, '^-?[0-9]+$') AS INT) AS crimes_96
FROM trimmed
WHERE a2 IS NOT NULL AND a3 IS NOT NULL
