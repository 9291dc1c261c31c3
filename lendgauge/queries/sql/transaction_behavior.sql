WITH activity AS (
    SELECT customer_id, count(*) / count(DISTINCT last_day(transaction_date)) AS volume,
           (sum(if(category = 'income', NULL, abs(amount))) * 100)::HUGEINT AS spent,
           (sum(if(category = 'income', amount, NULL)) * 100)::HUGEINT AS earned
    FROM retail_transactions JOIN retail_accounts USING (account_id) GROUP BY customer_id
), balances AS (
    SELECT customer_id, (snapshot_date - DATE '2026-01-01')::HUGEINT AS x, (closing_balance * 100)::HUGEINT AS y
    FROM (SELECT customer_id, unnest(snapshots, recursive := true) FROM retail_accounts)
    WHERE x + y IS NOT NULL
), slopes AS (
    SELECT customer_id,
           (count(*) * sum(x * y) - sum(x) * sum(y))
           / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) / 8640000 AS slope
    FROM balances GROUP BY customer_id
), measured AS (
    SELECT *, round(abs(volume - median(volume) OVER ()), 9) AS gap, if(earned > 0, spent / earned, NULL) AS ratio
    FROM activity LEFT JOIN slopes USING (customer_id)
)
SELECT customer_id, volume AS avg_monthly_tx_count,
       [100, 70, 40, 10][ntile(4) OVER (ORDER BY gap, customer_id)] AS points_tx_volume, ratio AS spend_to_income_ratio,
       if(ratio IS NULL, 55, [100, 70, 40, 10][ntile(4) OVER (PARTITION BY ratio IS NULL ORDER BY ratio, customer_id)])
           AS points_spend_ratio,
       slope AS balance_slope,
       if(slope IS NULL, 55, [10, 40, 70, 100][ntile(4) OVER (PARTITION BY slope IS NULL ORDER BY slope, customer_id)])
           AS points_balance_trend
FROM measured
