-- uses: candidate_metrics metric_weights
SELECT criterion, coalesce(sum(weight), 0) AS weight
FROM candidate_metrics LEFT JOIN metric_weights USING (metric, criterion)
GROUP BY criterion
