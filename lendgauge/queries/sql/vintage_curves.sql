-- uses: paid_out_loans delinquency_events
WITH loans AS (
    SELECT date_trunc('quarter', disbursement_date)::DATE AS payout_quarter, disbursement_date, event_date,
           (DATE '2026-10-03' - max(disbursement_date) OVER (PARTITION BY payout_quarter)) // 30 AS n_periods
    FROM paid_out_loans LEFT JOIN (FROM delinquency_events WHERE event_type = '30dpd') USING (application_id)
    WHERE disbursement_date <= DATE '2026-10-03'
)
SELECT payout_quarter, period, count(*) AS n_loans,
       count(*) FILTER (event_date <= disbursement_date + 30 * period) AS n_delinquent,
       n_delinquent / n_loans AS delinquency_rate
FROM (SELECT *, unnest(generate_series(1, n_periods))::INT AS period FROM loans)
GROUP BY payout_quarter, period
