-- uses: loan_score loan_metric_points
SELECT grade, 'metric' AS item_kind, metric AS item, avg(points) AS mean_points, count(*) AS n_loans
FROM loan_score JOIN loan_metric_points USING (loan_id)
GROUP BY ALL
UNION ALL
SELECT grade, 'criterion', replace(item, '_points', ''), avg(points), count(*)
FROM loan_score UNPIVOT (points FOR item IN (COLUMNS('_points$')))
GROUP BY ALL
