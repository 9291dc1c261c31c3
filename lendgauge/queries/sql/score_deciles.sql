-- uses: loan_score
WITH tenths AS (
    SELECT tenth, count(*) AS n, min(score) AS min_score, max(score) AS max_score, count(*) FILTER (is_bad) AS n_bad
    FROM (SELECT *, ntile(10) OVER (ORDER BY -score, loan_id)::INT AS tenth FROM loan_score WHERE split = 'train')
    GROUP BY tenth
)
SELECT *, n_bad / n AS bad_rate,
       tenth = (SELECT min(tenth) FROM tenths WHERE n_bad / n >= (SELECT sum(n_bad) / sum(n) FROM tenths)) AS is_stop
FROM tenths
