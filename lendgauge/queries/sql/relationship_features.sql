-- uses: ingest_loans ingest_accounts account_owners
SELECT loan_id, round(((loan_date - open_date) * 100 / 3044)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS history_months,
       if(first_card_date < loan_date, 1, 0) AS has_card, if(n_users > 1, 1, 0) AS joint_account,
       year(age(loan_date, birth_date))::INT AS age_at_loan,
       ifnull(unemployment_96, unemployment_95)::DOUBLE AS district_unemployment
FROM ingest_loans
JOIN ingest_accounts USING (account_id)
JOIN account_owners USING (account_id)
JOIN (SELECT account_id, count(*) AS n_users FROM ingest_dispositions GROUP BY ALL) USING (account_id)
