-- uses: loan_features loan_score
WITH cohorts AS (
    SELECT 'finished_A_vs_B' AS cohort, split, score, is_bad FROM loan_score WHERE status = 'A' OR status = 'B'
    UNION ALL
    SELECT 'issued_12m_before_data_end', split, score, is_bad
    FROM loan_score WHERE loan_id IN (SELECT loan_id FROM loan_features WHERE year(loan_date) < 1998)
), compared AS (
    SELECT *, count(*) FILTER (NOT is_bad) OVER (PARTITION BY cohort, split ORDER BY score DESC)
            - count(*) FILTER (NOT is_bad) OVER (PARTITION BY cohort, split ORDER BY score) AS margin
    FROM cohorts
)
SELECT cohort, split, round((total / nullif(n_bad * (n - n_bad), 0))::TEXT::DECIMAL(38, 18), 4)::DOUBLE AS gini,
       n, n_bad
FROM (SELECT cohort, split, sum(margin) FILTER (is_bad) AS total, count(*) AS n, count(*) FILTER (is_bad) AS n_bad
      FROM compared GROUP BY ALL)
