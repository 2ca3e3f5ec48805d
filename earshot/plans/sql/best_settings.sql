-- The best setting for each measure, judged by its latest finite value.
WITH measures AS (
    SELECT 'mean_ap' AS measure, run_id, rank, reg_param, alpha, mean_ap AS best_value
    FROM tuning_runs
    WHERE model = 'implicit' AND isfinite(alpha)
    UNION ALL
    SELECT 'precision_at_500', run_id, rank, reg_param, alpha, precision_at_500
    FROM tuning_runs
    WHERE model = 'implicit' AND isfinite(alpha)
    UNION ALL
    SELECT 'rmse', run_id, rank, reg_param, NULL, rmse
    FROM tuning_runs
    WHERE model = 'explicit'
),
latest AS (
    SELECT *
    FROM measures
    WHERE rank IS NOT NULL AND isfinite(reg_param) AND isfinite(best_value)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY measure, rank, reg_param, alpha)
)
SELECT *
FROM latest
WHERE measure <> 'rmse'
QUALIFY
    row_number() OVER (PARTITION BY measure ORDER BY best_value DESC, rank, reg_param, alpha) = 1
UNION ALL
SELECT *
FROM latest
WHERE measure = 'rmse'
QUALIFY row_number() OVER (ORDER BY best_value, reg_param, rank) = 1
