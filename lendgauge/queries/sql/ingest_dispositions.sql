-- uses: ingest_cards
WITH typed AS (
    SELECT disp_id, client_id, account_id, regexp_replace(disp_type, '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g') AS disp_type
    FROM raw_holders
)
SELECT typed.*, count(card_id) AS n_cards, min(issued_date) AS first_card_date
FROM typed LEFT JOIN ingest_cards USING (disp_id)
WHERE disp_type <> ''
GROUP BY ALL
