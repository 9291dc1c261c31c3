-- uses: ingest_transactions ingest_standing_orders
WITH transfers AS (
    SELECT *, min(trans_id) OVER (PARTITION BY account_id, operation, bank, partner_account) AS series_id,
           year(trans_date) * 12 + month(trans_date) AS month_no
    FROM ingest_transactions WHERE operation IN ('transfer_in', 'transfer_out') AND partner_account IS NOT NULL
), months AS (
    SELECT series_id, month_no, sum(amount) AS total, min(trans_date) AS first_date, max(trans_date) AS last_date,
           month_no - row_number() OVER (PARTITION BY series_id ORDER BY month_no) AS run
    FROM transfers GROUP BY series_id, month_no
), series AS (
    SELECT series_id, min(first_date) AS first_date, max(last_date) AS last_date, count(*)::INT AS n_months,
           (max(month_no) - min(month_no) + 1 - count(*))::INT AS n_skipped, max(run_length)::INT AS longest_run,
           median(total::DOUBLE) AS median_monthly_amount
    FROM (SELECT *, count(*) OVER (PARTITION BY series_id, run) AS run_length FROM months) GROUP BY series_id
)
SELECT series.series_id, account_id, operation, series.* EXCLUDE (series_id),
       operation = 'transfer_out' AND EXISTS (
           FROM ingest_standing_orders AS orders
           WHERE orders.account_id = transfers.account_id AND bank_to IS NOT DISTINCT FROM bank
                 AND account_to = partner_account) AS has_order
FROM series JOIN transfers ON trans_id = series.series_id
WHERE longest_run >= 3
