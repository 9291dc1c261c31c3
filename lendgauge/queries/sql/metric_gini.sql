-- uses: candidate_metrics metric_values
WITH populations AS (
    SELECT 'all' AS population, * FROM metric_values UNION ALL SELECT split, * FROM metric_values WHERE split = 'train'
), compared AS (
    SELECT *, count(*) FILTER (NOT is_bad) OVER (PARTITION BY population, metric ORDER BY raw_value)
            - count(*) FILTER (NOT is_bad) OVER (PARTITION BY population, metric ORDER BY raw_value DESC) AS margin
    FROM populations WHERE raw_value IS NOT NULL
), measured AS (
    SELECT population, metric, count(*) AS n,
           sum(margin) FILTER (is_bad) / nullif(count(*) FILTER (is_bad) * count(*) FILTER (NOT is_bad), 0) AS gini
    FROM compared GROUP BY ALL
)
SELECT metric, criterion, coalesce(max(n) FILTER (population = 'train'), 0) AS n_train,
       (max(gini) FILTER (population = 'train') + 1) / 2 AS auc_train,
       max(gini) FILTER (population = 'train') AS gini_train, max(gini) FILTER (population = 'all') AS gini_all
FROM candidate_metrics LEFT JOIN measured USING (metric)
GROUP BY ALL
