-- uses: loan_score loan_features
WITH decided AS (
    SELECT split, cutoff, is_bad, amount, score >= cutoff AS passes
    FROM loan_score JOIN loan_features USING (loan_id, split, is_bad)
    JOIN (SELECT DISTINCT split, floor(score)::INT AS cutoff FROM loan_score) USING (split)
)
SELECT split, cutoff, count(*) FILTER (passes) AS n_approved, avg(passes::INT) AS approval_rate,
       avg(is_bad::INT) FILTER (passes) AS bad_rate_approved,
       avg((NOT passes)::INT) FILTER (is_bad) AS defaults_avoided,
       avg((NOT passes)::INT) FILTER (NOT is_bad) AS good_refused,
       sum(if(passes, amount, 0))::DECIMAL(22, 2) AS amount_approved,
       sum(if(passes AND is_bad, amount, 0))::DECIMAL(22, 2) AS amount_defaulted
FROM decided
GROUP BY split, cutoff
