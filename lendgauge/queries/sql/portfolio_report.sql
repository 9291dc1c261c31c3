-- uses: loan_score fit_scorecard metric_weights validation_summary
SELECT count(*) AS n_loans, count(*) FILTER (is_bad) AS n_bad, n_bad / n_loans AS bad_rate,
       count(*) FILTER (approved) / n_loans AS approval_rate,
       avg(if(approved, is_bad::DOUBLE, NULL)) AS bad_rate_approved,
       avg(if(approved, NULL, is_bad::DOUBLE)) AS bad_rate_rejected,
       (SELECT param_value FROM fit_scorecard WHERE param_name = 'approve_cutoff') AS approve_cutoff,
       (SELECT count(*)::INT FROM metric_weights) AS n_kept_metrics,
       (SELECT gini FROM validation_summary WHERE split = 'train') AS gini_train,
       (SELECT gini FROM validation_summary WHERE split = 'test') AS gini_test
FROM loan_score
