-- uses: ingest_transactions
WITH closings AS (
    SELECT account_id, trans_date, last(balance ORDER BY trans_id) AS balance FROM ingest_transactions GROUP BY ALL
), calendar AS (
    SELECT account_id,
           unnest(generate_series(min(trans_date), last_day(max(trans_date)), INTERVAL 1 DAY))::DATE AS trans_date
    FROM closings GROUP BY account_id
), months AS (
    SELECT account_id, date_trunc('month', calendar.trans_date)::DATE AS month_start, list(balance) AS balances
    FROM calendar ASOF JOIN closings USING (account_id, trans_date)
    GROUP BY ALL
), half_years AS (
    SELECT *, flatten(list(balances) OVER (PARTITION BY account_id ORDER BY month_start ROWS 5 PRECEDING)) AS recent
    FROM months
)
SELECT account_id, month_start, len(balances)::INT AS n_days, list_avg(balances) AS avg_balance,
       len([balance FOR balance IN balances IF balance < 0])::INT AS days_overdrawn,
       list_avg(recent) AS avg_balance_6m, coalesce(list_stddev_samp(recent), 0) AS stddev_balance_6m
FROM half_years
