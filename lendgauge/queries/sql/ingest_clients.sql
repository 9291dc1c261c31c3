WITH first_rows AS (
    SELECT client_id, district_id, try_cast(regexp_extract(birth_number, '^[\s\v\xA0]*([0-9]{6})', 1) AS INT) AS digits
    FROM raw_holders
    QUALIFY disp_id = min(disp_id) OVER (PARTITION BY client_id)
), parts AS (
    SELECT *, digits // 10000 AS yy, digits // 100 % 100 AS mm, digits % 100 AS dd FROM first_rows
)
SELECT client_id, try(make_date(1900 + yy, if(mm > 50, mm - 50, mm), dd)) AS birth_date,
       if(mm > 50, 'F', 'M') AS gender, district_id
FROM parts
WHERE birth_date IS NOT NULL
