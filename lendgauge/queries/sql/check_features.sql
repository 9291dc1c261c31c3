-- uses: ingest_loans loan_features
SELECT 'counts_ok' AS check_name, count(*) AS observed,
       count(*) >= 0.75 * (SELECT count(*) FROM ingest_loans)
           AND count(DISTINCT is_bad) FILTER (split = 'train') = 2 AS ok
FROM loan_features
UNION ALL SELECT 'nulls_ok', count(*), count(*) = 0 FROM loan_features
          WHERE months_observed + penalty_events + min_balance + history_months IS NULL
UNION ALL SELECT 'no_leak_ok', count(*), count(*) = 0 FROM loan_features
          WHERE loan_date - last_trans_date < 1 OR loan_date - first_trans_date > 365
UNION ALL SELECT 'months_ok', count(*), count(*) = 0 FROM loan_features
          WHERE NOT (months_observed > 0 AND months_observed <= 12)
UNION ALL SELECT 'penalty_ok', count(*), count(*) <= 0.3 * (SELECT count(*) FROM loan_features) FROM loan_features
          WHERE penalty_events > 0
