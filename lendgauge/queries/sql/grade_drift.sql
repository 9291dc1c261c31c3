-- uses: loan_features loan_score
WITH periods AS (
    SELECT make_date(year(loan_date), if(month(loan_date) < 7, 1, 7), 1) AS period_start, grade, count(*) AS n,
           count(*) FILTER (is_bad) AS n_bad
    FROM loan_score JOIN loan_features USING (loan_id, is_bad) GROUP BY ALL
), training AS (
    SELECT grade, count(*) FILTER (is_bad) / count(*) AS train_bad_rate, count(*) / sum(count(*)) OVER () AS portion
    FROM loan_score WHERE split = 'train' GROUP BY grade
)
SELECT periods.*, n_bad / n AS bad_rate, n / sum(n) OVER (PARTITION BY period_start) AS share, train_bad_rate,
       coalesce(portion, 0) AS train_share, n_bad / n - train_bad_rate AS drift
FROM periods LEFT JOIN training USING (grade)
