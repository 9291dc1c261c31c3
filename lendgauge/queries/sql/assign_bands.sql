-- uses: metric_values quantile_cuts
SELECT loan_id, metric, raw_value, if(raw_value IS NULL, NULL, count(*) FILTER (cut_value < raw_value))::INT AS band
FROM metric_values LEFT JOIN quantile_cuts USING (metric)
GROUP BY loan_id, metric, raw_value
