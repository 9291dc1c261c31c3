-- uses: example_loans monthly_cashflow
SELECT example, monthly_cashflow.* FROM example_loans JOIN monthly_cashflow USING (loan_id)
