-- uses: loan_score
SELECT *, round((n_bad / n)::TEXT::DECIMAL(38, 18), 4)::DOUBLE AS bad_rate,
       round((n / sum(n) OVER (PARTITION BY split))::TEXT::DECIMAL(38, 18), 4)::DOUBLE AS share
FROM (SELECT split, grade, count(loan_id) AS n, sum(is_bad::INT)::BIGINT AS n_bad FROM loan_score GROUP BY ALL)
