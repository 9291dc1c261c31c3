-- uses: complete_prior_scores
SELECT customer_id, score_value AS prior_value, risk_grade AS prior_grade
FROM complete_prior_scores
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY (score_date, score_id, place) DESC) = 1
