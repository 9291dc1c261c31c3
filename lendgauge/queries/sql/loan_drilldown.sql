-- uses: candidate_metrics metric_weights loan_metric_points scorecard_table loan_score
SELECT loan_id, metric, criterion, rank() OVER (PARTITION BY loan_id ORDER BY strength DESC, place)::INT AS weight_rank,
       raw_value, band_label, band_points, points, weight, weight * points AS contribution, score, grade
FROM loan_metric_points
JOIN metric_weights USING (metric)
JOIN candidate_metrics USING (metric, criterion)
JOIN (SELECT metric, band, band_label FROM scorecard_table) USING (metric, band)
JOIN loan_score USING (loan_id)
