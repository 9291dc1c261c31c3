-- uses: loan_score loan_features loan_metric_points monotonic_bands metric_weights metric_gini validation_by_grade
SELECT 'loan_scores' AS extract_name, count(*) AS n_rows, 11 AS n_columns FROM loan_score
UNION ALL SELECT 'loan_metrics', count(*), 18 FROM loan_features
UNION ALL SELECT 'loan_metric_points', count(*), 7 FROM loan_metric_points
UNION ALL SELECT 'scorecard_buckets', count(*), 7 FROM monotonic_bands
UNION ALL SELECT 'scorecard_weights', count(*), 3 FROM metric_weights
UNION ALL SELECT 'metric_evidence', count(*), 10 FROM metric_gini
UNION ALL SELECT 'results_by_grade', count(*), 6 FROM validation_by_grade
