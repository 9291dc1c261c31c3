-- uses: lookback_window
SELECT loan_id, trans_id, trans_date, k_symbol, amount, balance,
       k_symbol IS NOT DISTINCT FROM 'penalty_interest' AS is_penalty, balance < 0 AS is_overdrawn
FROM lookback_window
WHERE is_penalty OR is_overdrawn
