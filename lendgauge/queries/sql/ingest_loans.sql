WITH trimmed AS (
    SELECT loan_id, account_id,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (loan_id, account_id)), '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g'), '')
    FROM raw_loans
), typed AS (
    SELECT loan_id, account_id,
           try_strptime('19' || regexp_extract(loan_date, '^[0-9]{6}'), '%Y%m%d')::DATE AS loan_date,
           try_cast(regexp_extract(amount, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)) AS amount,
           try_cast(regexp_extract(duration, '^-?[0-9]+$') AS INT) AS duration_months,
           try_cast(regexp_extract(payments, '^-?[0-9]+(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)) AS monthly_payment,
           status, status IN ('B', 'D') AS is_bad
    FROM trimmed
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
