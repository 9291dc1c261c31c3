-- uses: duplicate_customers customer_scorecard
WITH pooled AS (
    SELECT person_id, min(customer_since_date) AS since,
           flatten(list(coalesce(incomes, []) ORDER BY customer_id)) AS all_incomes,
           flatten(list(coalesce(prior_scores, []) ORDER BY customer_id)) AS all_scores
    FROM retail_customers JOIN duplicate_customers USING (customer_id) GROUP BY person_id
), merged_customers AS MATERIALIZED (
    SELECT retail_customers.* REPLACE (since AS customer_since_date, all_incomes AS incomes, all_scores AS prior_scores)
    FROM retail_customers JOIN pooled ON person_id = customer_id
), merged_accounts AS MATERIALIZED (
    SELECT held.* REPLACE (coalesce(person_id, held.customer_id) AS customer_id)
    FROM retail_accounts AS held LEFT JOIN duplicate_customers AS holder ON holder.customer_id = held.customer_id
), merged_applications AS MATERIALIZED (
    SELECT held.* REPLACE (coalesce(person_id, held.customer_id) AS customer_id)
    FROM loan_applications AS held LEFT JOIN duplicate_customers AS holder ON holder.customer_id = held.customer_id
), person_scores AS (
    WITH retail_customers AS (FROM merged_customers), retail_accounts AS (FROM merged_accounts),
         loan_applications AS (FROM merged_applications)
    FROM (
-- insert: customer_scorecard
    )
)
SELECT people.customer_id, person_id, since AS person_since,
       (SELECT count(*) FROM merged_accounts AS held WHERE held.customer_id = person_id) AS n_accounts,
       (SELECT count(*) FROM merged_applications AS held WHERE held.customer_id = person_id) AS n_applications,
       own.score_value AS record_score, own.risk_grade AS record_grade,
       whole.score_value AS person_score, whole.risk_grade AS person_grade,
       (record_grade <= 'C') != (person_grade <= 'C') AS decision_changed
FROM duplicate_customers AS people JOIN pooled USING (person_id)
LEFT JOIN customer_scorecard AS own ON own.customer_id = people.customer_id
LEFT JOIN person_scores AS whole ON whole.customer_id = person_id
