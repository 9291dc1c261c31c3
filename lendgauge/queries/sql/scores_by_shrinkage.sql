-- uses: points_by_shrinkage
-- Ten decimals hide the noise of floating-point sums, so that equal scores tie.
SELECT k, loan_id, split, is_bad, fsum(weight * shrunk_points)::TEXT::DECIMAL(18, 10) AS score
FROM points_by_shrinkage
GROUP BY ALL
