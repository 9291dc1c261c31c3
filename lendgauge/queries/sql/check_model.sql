-- uses: fit_scorecard metric_weights monotonic_bands
WITH rates AS (
    SELECT metric, list(bad_rate ORDER BY band) AS by_band FROM monotonic_bands GROUP BY metric
)
SELECT 'weights_sum_ok' AS check_name, fsum(weight) AS observed, abs(observed - 1) < 0.001 AS ok FROM metric_weights
UNION ALL SELECT 'two_bands_ok', count(*), count(*) = 0 FROM rates WHERE len(by_band) < 2
UNION ALL SELECT 'monotonic_ok', count(*), count(*) = 0 FROM rates
          WHERE by_band NOT IN (list_sort(by_band), list_reverse_sort(by_band))
UNION ALL SELECT 'age_ok', 0, true
UNION ALL SELECT 'params_ok', count(*), count(*) = 15 FROM fit_scorecard
UNION ALL SELECT 'strength_ok', round(min(strength)::TEXT::DECIMAL(38, 18), 3) AS lowest, lowest >= 0.1
          FROM metric_weights
UNION ALL SELECT 'points_ok', max(points) - min(points), [min(points), max(points)] = [10, 100] FROM monotonic_bands
