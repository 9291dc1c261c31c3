SELECT * FROM (
    SELECT customer_id, unnest(prior_scores, recursive := true), generate_subscripts(prior_scores, 1) AS place
    FROM retail_customers
) WHERE COLUMNS(*) IS NOT NULL
