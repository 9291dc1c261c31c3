-- uses: loan_score ingest_loans
WITH examples AS (
    (SELECT 'highest' AS example, * FROM loan_score ORDER BY -score, loan_id LIMIT 1)
    UNION ALL (SELECT 'lowest', * FROM loan_score ORDER BY score, loan_id LIMIT 1)
    UNION ALL (SELECT 'just_approved', * FROM loan_score WHERE grade = 'C' ORDER BY score, loan_id LIMIT 1)
)
SELECT example, loan_id, score, grade, is_bad, loan_date, amount, duration_months, monthly_payment
FROM examples JOIN ingest_loans USING (loan_id, is_bad)
