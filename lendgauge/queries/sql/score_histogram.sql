-- uses: loan_score
SELECT floor(score)::INT // 5 * 5 AS score_from, score_from + 5 AS score_to,
       if(approved, 'Approve', 'Reject') AS decision, count(*) AS n_loans
FROM loan_score
GROUP BY score_from, decision
