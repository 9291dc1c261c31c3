SELECT line_id, regexp_extract_all(raw_line, '[^\s\v]+') AS fields
FROM credit_sample
WHERE fields[21] IN ('1', '2')
  AND regexp_full_match(concat_ws(' ', fields[2], fields[5], fields[13]), '\d{1,9} \d{1,9} \d{1,9}')
