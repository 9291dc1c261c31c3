-- uses: loan_features points_by_shrinkage scores_by_shrinkage tune_shrinkage grade_cutoffs
WITH criteria AS (
    SELECT k, loan_id, map(list(criterion), list(mean)) AS means
    FROM (SELECT k, loan_id, criterion,
                 round((fsum(weight * shrunk_points) / fsum(weight))::TEXT::DECIMAL(18, 10), 2)::DOUBLE AS mean
          FROM points_by_shrinkage GROUP BY k, loan_id, criterion)
    GROUP BY k, loan_id
), graded AS (
    SELECT *, coalesce((SELECT min(grade) FROM grade_cutoffs WHERE score::DOUBLE >= threshold), 'E') AS grade
    FROM scores_by_shrinkage JOIN tune_shrinkage USING (k) WHERE chosen
)
SELECT loan_id, split, is_bad, status, means['payment'] AS payment_points, means['income'] AS income_points,
       means['balance'] AS balance_points, means['relationship'] AS relationship_points,
       means['demographics'] AS demographics_points, round(score, 2)::DOUBLE AS score, grade, grade <= 'C' AS approved
FROM graded JOIN criteria USING (k, loan_id) JOIN loan_features USING (loan_id, split, is_bad)
