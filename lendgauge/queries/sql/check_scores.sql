-- uses: loan_features loan_score loan_metric_points metric_weights fit_scorecard validation_summary validation_by_grade
WITH train_grades AS (
    SELECT grade, n, n_bad / n < lag(n_bad / n) OVER (ORDER BY grade) AS is_inverted
    FROM validation_by_grade WHERE split = 'train'
), totals AS (
    SELECT loan_id, fsum(weight * points) AS total
    FROM loan_metric_points JOIN metric_weights USING (metric) GROUP BY ALL
)
SELECT 'rows_ok' AS check_name, count(*)::DOUBLE AS observed, count(*) = (SELECT count(*) FROM loan_features) AS ok
FROM loan_score
UNION ALL SELECT 'range_ok', count(*), count(*) = 0 FROM loan_score WHERE score < 0 OR score > 100
UNION ALL SELECT 'sum_ok', count(*), count(*) = 0
          FROM loan_score JOIN totals USING (loan_id) WHERE abs(score - total) >= 0.01
UNION ALL SELECT 'grade_monotonic_ok', count(*), count(*) = 0 FROM train_grades WHERE is_inverted
UNION ALL SELECT 'gini_matches_fit_ok', gini, abs(gini - param_value) < 0.005
          FROM validation_summary JOIN fit_scorecard ON param_name = split || '_gini'
UNION ALL SELECT 'grade_counts_match_fit_ok', count(*), count(*) = 0
          FROM fit_scorecard LEFT JOIN train_grades ON grade = param_name[-1]
          WHERE starts_with(param_name, 'n_train_grade_') AND param_value <> coalesce(n, 0)
