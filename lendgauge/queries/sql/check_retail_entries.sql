WITH incomes AS (SELECT unnest(incomes, recursive := true) FROM retail_customers),
prior_scores AS (SELECT unnest(prior_scores, recursive := true) FROM retail_customers),
snapshots AS (SELECT account_id, unnest(snapshots, recursive := true) FROM retail_accounts),
collateral AS (SELECT unnest(collateral, recursive := true) FROM loan_applications),
filled AS (
    UNPIVOT (
        SELECT 'incomes' AS list_name, count(*) AS n, count(COLUMNS(*)) FROM incomes
        UNION ALL BY NAME SELECT 'prior_scores' AS list_name, count(*) AS n, count(COLUMNS(*)) FROM prior_scores
        UNION ALL BY NAME SELECT 'collateral' AS list_name, count(*) AS n, count(COLUMNS(*)) FROM collateral
        UNION ALL BY NAME SELECT 'snapshots' AS list_name, count(*) AS n, count(COLUMNS(* EXCLUDE account_id))
                          FROM snapshots
    ) ON COLUMNS(* EXCLUDE (list_name, n)) INTO NAME field VALUE n_filled
), rules(rule_kind, target, n_entries, n_violations) AS (
    SELECT 'not_null', list_name || '.' || field, n, n - n_filled FROM filled
    UNION ALL SELECT 'domain', 'incomes.income_type', count(*),
                     count(*) FILTER (income_type NOT IN ('salary', 'business', 'rental', 'other')) FROM incomes
    UNION ALL SELECT 'domain', 'prior_scores.risk_grade', count(*),
                     count(*) FILTER (risk_grade NOT IN ('A', 'B', 'C', 'D', 'E')) FROM prior_scores
    UNION ALL SELECT 'unique', 'incomes.income_id', count(*), count(income_id) - count(DISTINCT income_id) FROM incomes
    UNION ALL SELECT 'unique', 'prior_scores.score_id', count(*), count(score_id) - count(DISTINCT score_id)
              FROM prior_scores
    UNION ALL SELECT 'unique', 'snapshots.snapshot_date', count(*),
                     count(snapshot_date) - count(DISTINCT account_id || ' ' || snapshot_date) FROM snapshots
)
SELECT *, n_violations = 0 AS ok FROM rules
