-- uses: loan_score
WITH cells AS (
    SELECT split, unnest(['A', 'B', 'C', 'D', 'E', 'Total']) AS grade,
           unnest(['Approve', 'Approve', 'Approve', 'Reject', 'Reject', NULL]) AS decision
    FROM (VALUES ('train'), ('test')) AS splits(split)
)
SELECT cells.split, cells.grade, count(loan_id) AS n, count(*) FILTER (is_bad) AS n_bad,
       n_bad / nullif(n, 0) AS bad_rate,
       decision, if(cells.grade = 'C', 'To be reviewed', decision) AS review_decision
FROM cells LEFT JOIN loan_score ON loan_score.split = cells.split AND cells.grade IN (loan_score.grade, 'Total')
GROUP BY cells.split, cells.grade, decision
