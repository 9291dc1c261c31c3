-- uses: account_owners loan_features loan_score
WITH grouped AS (
    SELECT is_bad, approved, unnest(['gender', 'age']) AS attribute,
           unnest([gender, CASE WHEN age_at_loan < 30 THEN '<30' WHEN age_at_loan < 45 THEN '30-44'
                                WHEN age_at_loan < 60 THEN '45-59' ELSE '60+' END]) AS group_label
    FROM loan_score JOIN loan_features USING (loan_id, is_bad) JOIN account_owners USING (account_id)
)
SELECT *, approval_rate / nullif(max(approval_rate) OVER (PARTITION BY attribute), 0) AS approval_ratio
FROM (SELECT attribute, group_label, count(*) AS n, avg(approved::DOUBLE) AS approval_rate,
             avg(is_bad::DOUBLE) AS bad_rate, avg(approved::DOUBLE) FILTER (NOT is_bad) AS good_approval_rate
      FROM grouped GROUP BY ALL)
