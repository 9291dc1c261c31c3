-- uses: assign_bands loan_features metric_gini select_metrics
WITH RECURSIVE placed AS (
    SELECT metric, is_bad, raw_value, gini_train > 0 AS nulls_on_top,
           if(metric IN ('has_card', 'joint_account'), (raw_value > 0)::INT, band) AS band
    FROM assign_bands JOIN loan_features USING (loan_id)
    JOIN metric_gini USING (metric) JOIN select_metrics USING (metric)
    WHERE split = 'train' AND verdict = 'selected'
), starting AS (
    SELECT metric, nulls_on_top, slot, {'top': max(raw_value), 'n': count(*), 'bad': count(*) FILTER (is_bad)} AS pool
    FROM (SELECT *, coalesce(band, if(nulls_on_top, max(band) OVER (PARTITION BY metric), 0)) AS slot FROM placed)
    GROUP BY metric, nulls_on_top, slot
), pooling(metric, nulls_on_top, direction, pools) AS (
    SELECT metric, nulls_on_top, if(pools[-1].bad / pools[-1].n >= pools[1].bad / pools[1].n, 1, -1), pools
    FROM (SELECT metric, nulls_on_top, list(pool ORDER BY slot) AS pools FROM starting GROUP BY ALL)
    UNION ALL
    SELECT metric, nulls_on_top, direction,
           pools[:i - 1]
           || [{'top': pools[i + 1].top, 'n': pools[i].n + pools[i + 1].n, 'bad': pools[i].bad + pools[i + 1].bad}]
           || pools[i + 2:]
    FROM (SELECT *, [j FOR j IN range(1, len(pools))
                     IF direction * (pools[j + 1].bad * pools[j].n - pools[j].bad * pools[j + 1].n) < 0][1] AS i
          FROM pooling)
    WHERE i IS NOT NULL
), pooled AS (
    SELECT metric, nulls_on_top, pools, len(pools) AS n_bands, unnest(range(1, len(pools) + 1)) AS i,
           pools[1].bad / pools[1].n > pools[-1].bad / pools[-1].n AS falls
    FROM (SELECT * FROM pooling QUALIFY len(pools) = min(len(pools)) OVER (PARTITION BY metric))
    WHERE len(pools) > 1
)
SELECT metric, (i - 1)::INT AS band, if(i = 1, NULL, pools[i - 1].top) AS lower_edge,
       if(i = n_bands, NULL, pools[i].top) AS upper_edge,
       [NULL, [100, 10], [100, 55, 10], [100, 70, 40, 10]][n_bands][if(falls, -i, i)] AS points,
       pools[i].bad / pools[i].n AS bad_rate, pools[i].n AS n_train, i = if(nulls_on_top, n_bands, 1) AS takes_nulls
FROM pooled
