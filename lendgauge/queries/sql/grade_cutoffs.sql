-- uses: scores_by_shrinkage tune_shrinkage
WITH train AS (
    SELECT score, is_bad, row_number() OVER (ORDER BY score DESC) AS place, count(*) OVER () AS n,
           count(*) FILTER (is_bad) OVER () AS n_bad
    FROM scores_by_shrinkage JOIN tune_shrinkage USING (k) WHERE chosen AND split = 'train'
), decile_points AS (
    SELECT DISTINCT score AS lowest FROM train WHERE place IN [(d * n + 9) // 10 FOR d IN range(1, 11)]
), deciles AS (
    SELECT lowest, count(*) FILTER (is_bad) * n >= count(*) * n_bad AS is_risky
    FROM train ASOF JOIN decile_points ON score >= lowest GROUP BY lowest, n, n_bad
), approval AS (
    SELECT coalesce(min(lowest), (SELECT max(score) FROM train)) AS line
    FROM deciles WHERE lowest > (SELECT max(lowest) FROM deciles WHERE is_risky)
), sides AS (
    SELECT line, list(score ORDER BY score DESC) FILTER (score >= line) AS approved,
           list(score ORDER BY score DESC) FILTER (score < line) AS rest
    FROM (SELECT score, (FROM approval) AS line FROM train) GROUP BY line
), boundaries AS (
    SELECT unnest(['A', 'B', 'C', 'D']) AS grade,
           unnest([approved[(len(approved) + 2) // 3], approved[(2 * len(approved) + 2) // 3], line,
                   coalesce(rest[(len(rest) + 1) // 2], line)]) AS boundary
    FROM sides
)
SELECT grade, boundary::DOUBLE AS boundary_score,
       (boundary + coalesce((SELECT max(score) FROM train WHERE score < boundary), boundary))::DOUBLE / 2 AS threshold
FROM boundaries
