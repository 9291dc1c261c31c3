SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC) = 1
