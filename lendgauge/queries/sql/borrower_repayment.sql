-- uses: paid_out_loans delinquency_events
SELECT customer_id, on_time_percent, coalesce(worst, 0)::INT AS worst_severity
FROM (SELECT customer_id, 100 * count(*) FILTER (loan_payments.status = 'on_time') / count(*) AS on_time_percent
      FROM paid_out_loans JOIN loan_payments USING (application_id) GROUP BY ALL)
LEFT JOIN (SELECT customer_id, max(list_position([30, 60, 90, 180], days_past_due)) AS worst
           FROM paid_out_loans JOIN delinquency_events USING (application_id) GROUP BY ALL) USING (customer_id)
