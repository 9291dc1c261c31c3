WITH RECURSIVE keyed AS (
    SELECT customer_id, date_of_birth,
           nullif(upper(regexp_replace(national_id, '[^A-Za-z0-9]', '', 'g')), '') AS id_key,
           nullif(lower(trim(regexp_replace(full_name, '[\s\v]+', ' ', 'g'), ' ')), '') AS name_key
    FROM retail_customers
), hubs AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY id_key) AS hub FROM keyed WHERE id_key IS NOT NULL
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY name_key, date_of_birth)
    FROM keyed WHERE name_key IS NOT NULL
), links AS (
    SELECT unnest([customer_id, hub]) AS source, unnest([hub, customer_id]) AS target FROM hubs
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM retail_customers
    UNION
    SELECT target, origin FROM reached JOIN links ON source = customer_id WHERE origin < target
)
SELECT customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS n_records
FROM reached
GROUP BY customer_id
