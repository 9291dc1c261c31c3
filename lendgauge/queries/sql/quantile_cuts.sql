-- uses: metric_values
WITH numbered AS (
    SELECT metric, raw_value, row_number() OVER (PARTITION BY metric ORDER BY raw_value) AS place,
           count(*) OVER (PARTITION BY metric) AS n, max(raw_value) OVER (PARTITION BY metric) AS highest
    FROM metric_values WHERE split = 'train' AND raw_value IS NOT NULL
)
SELECT DISTINCT metric, dense_rank() OVER (PARTITION BY metric ORDER BY raw_value)::INT AS cut_no,
       raw_value AS cut_value
FROM numbered
WHERE place IN (ceil(n / 4), ceil(2 * n / 4), ceil(3 * n / 4)) AND raw_value < highest
