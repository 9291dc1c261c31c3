-- uses: latest_applications
WITH entries AS (
    SELECT customer_id, unnest(incomes, recursive := true), generate_subscripts(incomes, 1) AS place
    FROM retail_customers
), declared AS (
    SELECT customer_id, sum(monthly_income)::DECIMAL(22, 2) AS total, count(*)::INT AS n_types
    FROM (SELECT * FROM entries WHERE COLUMNS(*) IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY customer_id, income_type
              ORDER BY (effective_date, income_id, place) DESC) = 1)
    GROUP BY customer_id
), measured AS (
    SELECT declared.*, if(total > 0, (requested_amount * 100)::BIGINT / (total * 100)::BIGINT, NULL) AS ratio
    FROM declared LEFT JOIN latest_applications USING (customer_id)
)
SELECT customer_id, total AS total_monthly_income, n_types AS income_type_count,
       [10, 40, 70, 100][ntile(4) OVER (ORDER BY total, customer_id)] AS points_income_level,
       if(n_types > 1, 100, 60) AS points_diversification, ratio AS amount_to_income_ratio,
       if(ratio IS NULL, 55, [100, 70, 40, 10][ntile(4) OVER (PARTITION BY ratio IS NULL ORDER BY ratio, customer_id)])
           AS points_debt_to_income
FROM measured
