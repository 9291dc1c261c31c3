WITH holders AS (
    SELECT customer_id, min(open_date) AS opened, bool_and(status = 'active') AS all_active,
           bool_or(status = 'active') AS any_active
    FROM retail_accounts GROUP BY customer_id
), days_settled AS (
    SELECT *, 2026 - year(opened) AS y, 10 - month(opened) - (day(opened) > 3)::INT AS m,
           3 - day(opened) + if(day(opened) > 3, day(last_day(opened)), 0) AS d
    FROM holders
)
SELECT customer_id, opened AS earliest_open_date,
       round(((365.25 * if(m < 0, y - 1, y) + 30 * if(m < 0, m + 12, m) + d)
              / 365.25)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS tenure_years,
       [10, 40, 70, 100][ntile(4) OVER (ORDER BY opened DESC, customer_id)] AS points_tenure,
       if(all_active, 100, if(any_active, 40, 0)) AS points_status
FROM days_settled
