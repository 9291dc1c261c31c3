-- uses: latest_applications
WITH measured AS (
    SELECT customer_id, year(age(DATE '2026-10-03', date_of_birth))::INT AS age,
           if(max_amount > min_amount,
              ((requested_amount - min_amount) * 100)::BIGINT / ((max_amount - min_amount) * 100)::BIGINT, NULL) AS pct
    FROM retail_customers LEFT JOIN latest_applications USING (customer_id) LEFT JOIN loan_products USING (product_id)
)
SELECT customer_id, age, [100, 70, 40, 10][ntile(4) OVER (ORDER BY abs(42 - age), customer_id)] AS points_age,
       pct AS pct_of_range,
       if(pct IS NULL, 55, [100, 70, 40, 10][ntile(4) OVER (PARTITION BY pct IS NULL ORDER BY pct, customer_id)])
           AS points_amount_range
FROM measured
