-- uses: loan_score
WITH compared AS (
    SELECT *, count(*) FILTER (NOT is_bad) OVER (PARTITION BY split ORDER BY score DESC)
            - count(*) FILTER (NOT is_bad) OVER (PARTITION BY split ORDER BY score) AS margin
    FROM loan_score
), figures AS (
    SELECT split, count(*) AS n, count(*) FILTER (is_bad) AS n_bad, count(*) FILTER (approved) AS n_approved,
           sum(margin) FILTER (is_bad) / nullif(n_bad * (n - n_bad), 0) AS gini, n_approved / n AS approval_rate,
           count(*) FILTER (is_bad AND approved) / nullif(n_approved, 0) AS bad_rate_approved,
           count(*) FILTER (is_bad AND NOT approved) / nullif(n - n_approved, 0) AS bad_rate_rejected
    FROM compared GROUP BY split
)
SELECT split, round(gini::TEXT::DECIMAL(38, 18), 4)::DOUBLE AS gini, n, n_bad,
       round(COLUMNS('_rate')::TEXT::DECIMAL(38, 18), 4)::DOUBLE
FROM figures
