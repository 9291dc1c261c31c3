-- uses: candidate_metrics metric_gini metric_correlation
WITH RECURSIVE ranked AS (
    SELECT metric, abs(gini_train) AS strength,
           row_number() OVER (ORDER BY abs(gini_train) DESC NULLS LAST, place)::INT AS strength_rank
    FROM metric_gini JOIN candidate_metrics USING (metric)
), twins AS (
    SELECT weaker.metric, stronger.metric AS twin, stronger.strength_rank AS twin_rank, spearman
    FROM ranked weaker
    JOIN ranked stronger ON stronger.strength_rank < weaker.strength_rank
    JOIN metric_correlation ON list_sort([metric_a, metric_b]) = list_sort([weaker.metric, stronger.metric])
    WHERE abs(spearman) >= 0.5 AND weaker.strength >= 0.1::DOUBLE
), queue AS (
    SELECT ranked.*, coalesce(list(twin) FILTER (twin IS NOT NULL), []) AS rivals
    FROM ranked LEFT JOIN twins USING (metric) GROUP BY ALL
), walk(step, chosen) AS (
    SELECT 0, []::TEXT[]
    UNION ALL
    SELECT strength_rank, if(strength >= 0.1::DOUBLE AND NOT list_has_any(rivals, chosen), chosen || [metric], chosen)
    FROM walk JOIN queue ON strength_rank = step + 1
), selected AS (
    SELECT unnest(chosen) AS name FROM walk WHERE step = 14
)
SELECT metric, strength, strength_rank,
       CASE WHEN metric IN (FROM selected) THEN 'selected' WHEN twin IS NULL THEN 'dropped_weak'
            ELSE 'dropped_duplicate' END AS verdict,
       twin, spearman AS twin_spearman
FROM ranked LEFT JOIN (SELECT * FROM twins WHERE twin IN (FROM selected)) USING (metric)
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY twin_rank) = 1
