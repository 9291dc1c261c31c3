-- uses: loan_features
SELECT segment, is_member, count(*) AS n, count(*) FILTER (is_bad) AS n_bad, n_bad / n AS bad_rate
FROM (SELECT is_bad, unnest(['has_card', 'joint_account', 'had_penalty', 'was_overdrawn']) AS segment,
             unnest([has_card = 1, joint_account = 1, penalty_events > 0, negative_balance_events > 0]) AS is_member
      FROM loan_features WHERE split = 'train')
GROUP BY segment, is_member
