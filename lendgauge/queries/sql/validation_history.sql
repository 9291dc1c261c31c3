-- uses: loan_features loan_score
SELECT ['<6', '6-12', '12+'][1 + (history_months >= 6)::INT + (history_months >= 12)::INT] AS history_bucket,
       count(*) AS n,
       round((count(*) FILTER (is_bad) / n)::TEXT::DECIMAL(38, 18), 4)::DOUBLE AS bad_rate,
       round((sum(round(score * 100)) / (n * 100))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS avg_score,
       round((count(*) FILTER (approved) / n)::TEXT::DECIMAL(38, 18), 4)::DOUBLE AS approval_rate
FROM loan_score JOIN loan_features USING (loan_id, is_bad)
GROUP BY history_bucket
