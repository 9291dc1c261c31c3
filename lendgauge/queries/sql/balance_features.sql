-- uses: lookback_window monthly_cashflow
WITH month_ends AS (
    SELECT loan_id, count(*)::INT AS n_months, sum(end_balance) AS total, avg(end_balance) AS mean,
           if(count(*) = 1, 0, stddev_samp(end_balance)) AS deviation,
           if(count(*) = 1, 0, regr_slope(end_balance, datediff('month', DATE '1995-01-01', month_start))) AS slope
    FROM monthly_cashflow
    GROUP BY loan_id
)
SELECT loan_id, min_balance, n_months,
       CASE WHEN total > 0 THEN round((deviation / mean)::TEXT::DECIMAL(38, 13), 4)::DOUBLE END AS balance_volatility,
       CASE WHEN total <> 0 THEN round((slope / abs(mean))::TEXT::DECIMAL(38, 13), 4)::DOUBLE END AS balance_trend
FROM month_ends JOIN (SELECT loan_id, min(balance) AS min_balance FROM lookback_window GROUP BY ALL) USING (loan_id)
