-- uses: points_by_shrinkage tune_shrinkage
SELECT loan_id, metric, raw_value, band, band_points, shrunk_points AS points
FROM points_by_shrinkage JOIN tune_shrinkage USING (k)
WHERE chosen
