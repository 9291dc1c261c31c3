-- uses: paid_out_loans
SELECT application_id, installment_no, disbursement_date + 30 * installment_no AS due_date,
       round((principal_amount * 100)::BIGINT / tenor_months)::DECIMAL(14, 0) * 0.01 AS amount_due
FROM (SELECT *, unnest(range(1, tenor_months + 1))::INT AS installment_no
      FROM paid_out_loans JOIN loan_products USING (product_id))
WHERE due_date <= DATE '2026-10-03'
