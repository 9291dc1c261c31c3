-- uses: monotonic_bands metric_weights
WITH edges AS (
    SELECT *, [if(edge < 0, '-', '')
               || if(metric IN ('dti', 'balance_volatility', 'balance_trend', 'spend_to_income'),
                     round(abs(edge)::TEXT::DECIMAL(38, 18), 2)::TEXT, round(abs(edge)::TEXT::DECIMAL(38, 18))::TEXT)
               FOR edge IN [lower_edge, upper_edge]] AS shown
    FROM monotonic_bands
)
SELECT metric, band, criterion,
       if(metric IN ('has_card', 'joint_account'), if(band = 0, 'no', 'yes'),
          concat_ws(' to ', '> ' || shown[1], '≤ ' || shown[2])) AS band_label,
       points, round(bad_rate::TEXT::DECIMAL(38, 18), 3)::DOUBLE AS bad_rate, n_train, weight, avg_points
FROM edges JOIN metric_weights USING (metric)
