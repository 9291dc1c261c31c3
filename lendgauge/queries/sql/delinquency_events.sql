-- uses: loan_status
SELECT application_id, event_type, step AS days_past_due, first_missed_date + step AS event_date
FROM (SELECT *, unnest([30, 60, 90, 180]) AS step, unnest(['30dpd', '60dpd', '90dpd', 'write_off']) AS event_type
      FROM loan_status) AS steps
WHERE steps.days_past_due >= step
