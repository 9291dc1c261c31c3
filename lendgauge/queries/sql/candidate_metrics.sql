SELECT * FROM (VALUES
    (1, 'penalty_events', 'payment', true), (2, 'negative_balance_events', 'payment', true),
    (3, 'dti', 'income', true), (4, 'income_sources', 'income', false), (5, 'monthly_inflow', 'income', false),
    (6, 'balance_volatility', 'balance', true), (7, 'min_balance', 'balance', true),
    (8, 'balance_trend', 'balance', false), (9, 'spend_to_income', 'balance', false),
    (10, 'history_months', 'relationship', false), (11, 'has_card', 'relationship', false),
    (12, 'joint_account', 'relationship', false),
    (13, 'age_at_loan', 'demographics', false), (14, 'district_unemployment', 'demographics', false)
) AS candidates(place, metric, criterion, window_metric)
