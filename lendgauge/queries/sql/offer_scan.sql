-- uses: customer_scorecard
SELECT *, DATE '2026-10-03' AS offer_date, 'pending' AS offer_status
FROM (SELECT customer_id, unnest((SELECT list(product_id) FROM loan_products)) AS product_id, score_value, risk_grade
      FROM customer_scorecard WHERE risk_grade <= 'C')
ANTI JOIN loan_applications USING (customer_id, product_id)
