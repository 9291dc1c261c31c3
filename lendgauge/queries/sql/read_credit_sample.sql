-- uses: credit_sample_fields
SELECT line_id, fields[2]::INT AS duration_months, fields[5]::INT AS amount, fields[13]::INT AS age,
       fields[21] = '2' AS is_bad
FROM credit_sample_fields
