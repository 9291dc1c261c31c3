-- uses: metric_values metric_weights monotonic_bands
SELECT k, loan_id, split, is_bad, metric, criterion, weight, raw_value, band, points AS band_points,
       if(window_metric, (points * months_observed + avg_points * k) / (months_observed + k), points) AS shrunk_points
FROM (SELECT *, unnest([3, 6, 12]) AS k FROM metric_values)
JOIN metric_weights USING (metric)
JOIN monotonic_bands USING (metric)
WHERE if(raw_value IS NULL, takes_nulls,
         raw_value > ifnull(lower_edge, '-inf') AND raw_value <= ifnull(upper_edge, 'inf'))
