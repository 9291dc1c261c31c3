-- uses: assign_bands loan_features
SELECT metric, band, count(*) AS n, count(*) FILTER (is_bad) AS n_bad, n_bad / n AS bad_rate,
       min(raw_value) AS min_value, max(raw_value) AS max_value
FROM assign_bands JOIN loan_features USING (loan_id)
WHERE split = 'train' AND band IS NOT NULL
GROUP BY metric, band
