-- uses: candidate_metrics metric_correlation metric_weights
WITH pairs AS (
    SELECT unnest([metric_a, metric_b]) AS metric, unnest([metric_b, metric_a]) AS partner,
           round(spearman::TEXT::DECIMAL(38, 18), 3)::DOUBLE AS spearman
    FROM metric_correlation
), strong AS (
    SELECT *, partner IN (SELECT metric FROM metric_weights) AS partner_kept FROM pairs WHERE abs(spearman) >= 0.5
)
SELECT strong.*,
       partner_kept AND rank() OVER (PARTITION BY strong.metric, partner_kept ORDER BY -abs(spearman), place) = 1
           AS is_closest_kept
FROM strong JOIN candidate_metrics ON candidate_metrics.metric = partner
