-- uses: tune_shrinkage grade_cutoffs loan_score
WITH train AS (SELECT * FROM loan_score WHERE split = 'train')
SELECT 'shrink_k' AS param_name, k::DOUBLE AS param_value FROM tune_shrinkage WHERE chosen
UNION ALL SELECT 'train_gini', train_gini FROM tune_shrinkage WHERE chosen
UNION ALL SELECT 'grade_' || grade, threshold FROM grade_cutoffs
UNION ALL SELECT 'approve_cutoff', threshold FROM grade_cutoffs WHERE grade = 'C'
UNION ALL SELECT 'n_train', count(*) FROM train
UNION ALL SELECT 'n_train_bad', count(*) FROM train WHERE is_bad
UNION ALL SELECT 'portfolio_bad_rate', count(*) FILTER (is_bad) / count(*) FROM train
UNION ALL SELECT 'n_train_grade_' || grade, count(loan_id)
          FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS grade) LEFT JOIN train USING (grade) GROUP BY grade
