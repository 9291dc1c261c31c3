-- uses: borrower_repayment payment_behavior income_capacity transaction_behavior account_relationship demographics
-- uses: customer_scorecard
WITH criteria(criterion, share, metrics) AS (
    VALUES ('payment_behavior', 0.35, ['points_on_time', 'points_delinquency']),
           ('income_capacity', 0.25, ['points_income_level', 'points_diversification', 'points_debt_to_income']),
           ('transaction_behavior', 0.20, ['points_tx_volume', 'points_spend_ratio', 'points_balance_trend']),
           ('account_relationship', 0.10, ['points_tenure', 'points_status']),
           ('demographics', 0.10, ['points_age', 'points_amount_range'])
), earned AS (
    UNPIVOT (
        SELECT customer_id, points_delinquency,
               10 + 30 * len([step FOR step IN [70, 85, 95] IF on_time_percent >= step]) AS points_on_time
        FROM payment_behavior JOIN borrower_repayment USING (customer_id)
        UNION ALL BY NAME SELECT customer_id, COLUMNS('^points_') FROM income_capacity
        UNION ALL BY NAME SELECT customer_id, COLUMNS('^points_') FROM transaction_behavior
        UNION ALL BY NAME SELECT customer_id, COLUMNS('^points_') FROM account_relationship
        UNION ALL BY NAME SELECT customer_id, COLUMNS('^points_') FROM demographics
    ) ON COLUMNS('^points_') INTO NAME metric VALUE points
), slots AS (
    SELECT *, unnest(metrics) AS metric FROM customer_scorecard, criteria
)
SELECT customer_id, metric, criterion, points::INT AS points,
       points IS NULL AND criterion != 'payment_behavior' AS blocks_score,
       if(points IS NULL OR score_value IS NULL, NULL,
          share / len(metrics) / if(payment_behavior_points IS NULL, 0.65, 1)) AS weight,
       weight * points AS contribution, score_value, risk_grade
FROM slots LEFT JOIN earned USING (customer_id, metric)
