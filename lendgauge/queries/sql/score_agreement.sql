-- uses: customer_scorecard latest_prior_scores
SELECT nullif(corr(score_value, prior_value), 'nan') AS correlation, count(score_value) AS n_customers
FROM customer_scorecard JOIN latest_prior_scores USING (customer_id)
