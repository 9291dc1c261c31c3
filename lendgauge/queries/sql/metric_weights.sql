-- uses: candidate_metrics select_metrics monotonic_bands
SELECT metric, criterion, strength, strength / sum(strength) OVER () AS weight,
       sum(strength) OVER (PARTITION BY criterion) / sum(strength) OVER () AS criterion_weight,
       null_band, window_metric, avg_points
FROM (SELECT metric, max(band) FILTER (takes_nulls) AS null_band, sum(points * n_train) / sum(n_train) AS avg_points
      FROM monotonic_bands GROUP BY metric)
JOIN select_metrics USING (metric)
JOIN candidate_metrics USING (metric)
