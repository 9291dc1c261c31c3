-- uses: ingest_loans
SELECT status, is_bad, count(*) AS n_loans FROM ingest_loans GROUP BY ALL
