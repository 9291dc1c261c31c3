-- uses: borrower_repayment payment_behavior income_capacity transaction_behavior account_relationship demographics
WITH criteria AS (
    SELECT customer_id,
           (10 + 30 * len([step FOR step IN [70, 85, 95] IF on_time_percent >= step]) + points_delinquency) / 2
               AS payment_behavior_points,
           (points_income_level + points_diversification + points_debt_to_income) / 3 AS income_capacity_points,
           (points_tx_volume + points_spend_ratio + points_balance_trend) / 3 AS transaction_behavior_points,
           (points_tenure + points_status) / 2 AS account_relationship_points,
           (points_age + points_amount_range) / 2 AS demographics_points
    FROM demographics
    LEFT JOIN borrower_repayment USING (customer_id) LEFT JOIN payment_behavior USING (customer_id)
    LEFT JOIN income_capacity USING (customer_id) LEFT JOIN transaction_behavior USING (customer_id)
    LEFT JOIN account_relationship USING (customer_id)
), weighted AS (
    SELECT *, (35 * coalesce(payment_behavior_points, 0) + 25 * income_capacity_points
               + 20 * transaction_behavior_points + 10 * (account_relationship_points + demographics_points))
              / if(payment_behavior_points IS NULL, 65, 100) AS composite,
           (300 + 5.5 * composite)::TEXT::DECIMAL(18, 9) AS scaled
    FROM criteria
)
SELECT customer_id, round(COLUMNS('_points$')::TEXT::DECIMAL(18, 9), 2)::DECIMAL(5, 2),
       round(composite::TEXT::DECIMAL(18, 9), 2)::DECIMAL(5, 2) AS composite_score, round(scaled)::INT AS score_value,
       if(scaled IS NULL, NULL, 'EDCBA'[1 + len([step FOR step IN [500, 600, 680, 750] IF scaled >= step])])
           AS risk_grade,
       DATE '2026-10-03' AS calculated_date
FROM weighted
