SELECT * FROM loan_applications WHERE principal_amount IS NOT NULL AND disbursement_date IS NOT NULL
