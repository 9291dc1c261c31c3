-- uses: candidate_metrics metric_values
WITH pairs AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b
    FROM candidate_metrics a JOIN candidate_metrics b ON a.place < b.place
), ranked AS (
    SELECT metric_a, metric_b, rank() OVER by_a + count(*) OVER by_a AS rank_a,
           rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM pairs
    JOIN metric_values a ON a.metric = metric_a
    JOIN metric_values b ON b.metric = metric_b AND b.loan_id = a.loan_id
    WHERE a.split = 'train' AND a.raw_value IS NOT NULL AND b.raw_value IS NOT NULL
    WINDOW by_a AS (PARTITION BY metric_a, metric_b ORDER BY a.raw_value),
           by_b AS (PARTITION BY metric_a, metric_b ORDER BY b.raw_value)
), centred AS (
    SELECT metric_a, metric_b, rank_a - count(*) OVER pair - 1 AS x, rank_b - count(*) OVER pair - 1 AS y
    FROM ranked WINDOW pair AS (PARTITION BY metric_a, metric_b)
)
SELECT metric_a, metric_b, count(x) AS n, coalesce(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0), 0) AS spearman
FROM pairs LEFT JOIN centred USING (metric_a, metric_b)
GROUP BY ALL
