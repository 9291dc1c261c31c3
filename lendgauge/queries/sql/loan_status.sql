-- uses: paid_out_loans
WITH billed AS (
    SELECT application_id, sum(amount_paid) AS paid, min(due_date) FILTER (status = 'missed') AS first_missed_date
    FROM loan_payments WHERE due_date <= DATE '2026-10-03' GROUP BY ALL
)
SELECT application_id, customer_id, coalesce(paid, 0)::DECIMAL(22, 2) AS paid_total,
       greatest(principal_amount - paid_total, 0)::DECIMAL(22, 2) AS outstanding_balance, first_missed_date,
       coalesce(DATE '2026-10-03' - first_missed_date, 0)::INT AS days_past_due,
       CASE WHEN days_past_due >= 180 THEN 'written_off' WHEN days_past_due >= 30 THEN 'delinquent'
            WHEN outstanding_balance = 0 AND disbursement_date + 30 * tenor_months <= DATE '2026-10-03' THEN 'closed'
            ELSE 'current' END AS servicing_status
FROM paid_out_loans LEFT JOIN billed USING (application_id) LEFT JOIN loan_products USING (product_id)
