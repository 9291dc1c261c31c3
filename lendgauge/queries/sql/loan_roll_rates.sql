-- uses: paid_out_loans loan_status
WITH billed AS (
    SELECT application_id, sum(amount_paid) AS paid,
           DATE '2026-08-31' - min(due_date) FILTER (status = 'missed') AS overdue
    FROM loan_payments WHERE due_date <= DATE '2026-08-31' GROUP BY application_id
), earlier AS (
    SELECT application_id,
           CASE WHEN overdue >= 180 THEN 'written_off' WHEN overdue >= 30 THEN 'delinquent'
                WHEN principal_amount <= coalesce(paid, 0)
                     AND disbursement_date + 30 * tenor_months <= DATE '2026-08-31' THEN 'closed'
                ELSE 'current' END AS status_before
    FROM paid_out_loans LEFT JOIN billed USING (application_id) LEFT JOIN loan_products USING (product_id)
    WHERE disbursement_date <= DATE '2026-08-31'
)
SELECT coalesce(status_before, 'new') AS status_before, servicing_status AS status_after, count(*) AS n_loans,
       sum(outstanding_balance)::DECIMAL(22, 2) AS outstanding_balance,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.status_before) AS roll_rate
FROM loan_status LEFT JOIN earlier USING (application_id)
GROUP BY earlier.status_before, servicing_status
