-- uses: scores_by_shrinkage
WITH compared AS (
    SELECT *, count(*) FILTER (NOT is_bad) OVER (PARTITION BY k ORDER BY score DESC)
            - count(*) FILTER (NOT is_bad) OVER (PARTITION BY k ORDER BY score) AS margin
    FROM scores_by_shrinkage WHERE split = 'train'
), trials AS (
    SELECT k, sum(margin) FILTER (is_bad) / (count(*) FILTER (is_bad) * count(*) FILTER (NOT is_bad)) AS train_gini
    FROM compared GROUP BY k
)
SELECT *, k = (SELECT CASE WHEN g[3] - if(g[2] - g[1] > 1e-9, g[2], g[1]) > 1e-9 THEN 12
                           WHEN g[2] - g[1] > 1e-9 THEN 6 ELSE 3 END
               FROM (SELECT list(train_gini ORDER BY k) AS g FROM trials)) AS chosen
FROM trials
