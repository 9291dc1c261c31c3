-- uses: credit_sample_fields read_credit_sample
SELECT factor, segment, count(*) AS n, count(*) FILTER (is_bad) AS n_bad, n_bad / n AS bad_rate
FROM (SELECT is_bad,
             unnest(['checking_balance', 'employment', 'installment_burden', 'age_distance', 'amount']) AS factor,
             unnest([fields[1], fields[7], fields[8],
                     CASE WHEN abs(age - 42) <= 5 THEN '0-5' WHEN abs(age - 42) <= 10 THEN '6-10'
                          WHEN abs(age - 42) <= 15 THEN '11-15' ELSE '16+' END,
                     CASE WHEN amount < 1500 THEN '<1500' WHEN amount < 3000 THEN '1500-2999'
                          WHEN amount < 6000 THEN '3000-5999' ELSE '6000+' END]) AS segment
      FROM credit_sample_fields JOIN read_credit_sample USING (line_id))
GROUP BY factor, segment
