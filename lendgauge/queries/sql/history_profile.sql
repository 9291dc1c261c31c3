-- uses: loan_features
SELECT min(history_months) AS history_min, median(history_months) AS history_median, max(history_months) AS history_max,
       min(months_observed) AS observed_min, median(months_observed) AS observed_median,
       max(if(split = 'train', loan_date, NULL)) AS train_end, min(if(split = 'test', loan_date, NULL)) AS test_start,
       round(avg(amount))::BIGINT AS avg_amount, median(duration_months::DOUBLE) AS duration_median
FROM loan_features
