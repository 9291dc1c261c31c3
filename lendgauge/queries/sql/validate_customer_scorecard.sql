-- uses: customer_scorecard latest_prior_scores
SELECT risk_grade, prior_grade, count(*) AS n_customers,
       sum(count(*)) OVER (PARTITION BY risk_grade)::BIGINT AS n_in_grade
FROM customer_scorecard LEFT JOIN latest_prior_scores USING (customer_id)
GROUP BY risk_grade, prior_grade
