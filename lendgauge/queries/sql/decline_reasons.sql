-- uses: candidate_metrics loan_drilldown loan_features tune_shrinkage
WITH losses AS (
    SELECT loan_id, grade, metric, place, band_label,
           weight * (100 - band_points)
           * if(window_metric, months_observed / (months_observed + (SELECT k FROM tune_shrinkage WHERE chosen)), 1)
               AS points_lost
    FROM loan_drilldown JOIN candidate_metrics USING (metric) JOIN loan_features USING (loan_id)
    WHERE grade IN ('D', 'E')
)
SELECT loan_id, grade, row_number() OVER (PARTITION BY loan_id ORDER BY round(points_lost, 9) DESC, place)::INT
           AS reason_no,
       metric, band_label, points_lost
FROM losses
WHERE points_lost > 0
