-- uses: assign_bands loan_features
WITH bands AS (
    SELECT metric, band, count(*) FILTER (split = 'train') AS in_train, count(*) FILTER (split = 'test') AS in_test
    FROM assign_bands JOIN loan_features USING (loan_id) GROUP BY ALL
), totals AS (
    SELECT metric, sum(in_train)::BIGINT AS n_train, sum(in_test)::BIGINT AS n_test, count(*) AS n_bands
    FROM bands GROUP BY ALL
), shares AS (
    SELECT *, (2 * in_train + 1) / (2 * n_train + n_bands) AS p, (2 * in_test + 1) / (2 * n_test + n_bands) AS q
    FROM bands JOIN totals USING (metric)
)
SELECT metric, n_train, n_test, if(n_train > 0 AND n_test > 0, sum((q - p) * ln(q / p)), NULL) AS psi,
       CASE WHEN psi >= 0.25 THEN 'shifted' WHEN psi >= 0.1 THEN 'watch' WHEN psi < 0.1 THEN 'stable' END AS verdict
FROM shares
GROUP BY metric, n_train, n_test
