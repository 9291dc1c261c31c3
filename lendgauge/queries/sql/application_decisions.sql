-- uses: complete_prior_scores
SELECT application_id, a.customer_id, score_date, score_value,
       CASE WHEN score_value >= 600 THEN 'approved' WHEN score_value < 600 THEN 'rejected' ELSE 'pending' END
           AS policy_decision,
       list_sort([policy_decision, status]) = ['approved', 'rejected'] AS is_override
FROM loan_applications a
LEFT JOIN complete_prior_scores s ON s.customer_id = a.customer_id AND score_date <= application_date
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY (score_date, score_id, place) DESC) = 1
