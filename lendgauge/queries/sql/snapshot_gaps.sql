WITH days AS (
    SELECT DISTINCT account_id, unnest(snapshots).snapshot_date AS day FROM retail_accounts
)
SELECT account_id, day AS gap_after, lead(day) OVER (PARTITION BY account_id ORDER BY day) AS gap_before,
       (gap_before - gap_after)::INT AS gap_days, (gap_days - 1) // 7 AS n_missed
FROM days
QUALIFY gap_days > 7
