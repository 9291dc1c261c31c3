-- uses: customer_scorecard
SELECT risk_grade, count(*) AS n_customers FROM customer_scorecard GROUP BY ALL
