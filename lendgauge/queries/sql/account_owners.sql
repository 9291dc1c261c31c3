-- uses: ingest_dispositions ingest_clients ingest_districts
SELECT account_id, first_card_date, birth_date, gender, unemployment_95, unemployment_96
FROM (SELECT * FROM ingest_dispositions WHERE disp_type = 'OWNER'
      QUALIFY disp_id = min(disp_id) OVER (PARTITION BY account_id))
JOIN ingest_clients USING (client_id)
JOIN ingest_districts USING (district_id)
