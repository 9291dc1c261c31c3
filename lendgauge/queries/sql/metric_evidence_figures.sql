-- uses: metric_gini quartile_bad_rates select_metrics monotonic_bands
-- The evidence without its sentence of explanation.
WITH figures AS (
    SELECT metric, criterion, gini_train, gini_all,
           max(bad_rate) FILTER (band = 0) AS bad_rate_q1, max(bad_rate) FILTER (band = 1) AS bad_rate_q2,
           max(bad_rate) FILTER (band = 2) AS bad_rate_q3, max(bad_rate) FILTER (band = 3) AS bad_rate_q4
    FROM metric_gini LEFT JOIN quartile_bad_rates USING (metric)
    GROUP BY ALL
)
SELECT metric, criterion, round(COLUMNS('^(?:gini|bad_rate)_')::TEXT::DECIMAL(38, 18), 3)::DOUBLE,
       CASE WHEN metric IN (SELECT metric FROM monotonic_bands) THEN 'kept'
            WHEN verdict = 'selected' THEN 'dropped_weak' ELSE verdict END AS verdict
FROM figures JOIN select_metrics USING (metric)
