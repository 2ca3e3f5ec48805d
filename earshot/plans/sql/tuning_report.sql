-- The latest finite value of each implicit measure, by alpha, over the tuning grid.
WITH measures AS (
    SELECT *, 'mean_ap' AS measure, mean_ap AS value FROM tuning_runs
    UNION ALL
    SELECT *, 'precision_at_500', precision_at_500 FROM tuning_runs
),
grid AS (
    SELECT measure, rank, reg_param::DOUBLE AS reg_param
    FROM
        (VALUES ('mean_ap'), ('precision_at_500')) AS names (measure),
        (VALUES (10), (15), (20)) AS ranks (rank),
        (VALUES (0.1), (0.5), (1)) AS reg_params (reg_param)
)
SELECT
    measure,
    rank,
    reg_param,
    arg_max(value, run_id) FILTER (alpha = 1) AS alpha_1,
    arg_max(value, run_id) FILTER (alpha = 5) AS alpha_5,
    arg_max(value, run_id) FILTER (alpha = 10) AS alpha_10
FROM grid
LEFT JOIN (FROM measures WHERE model = 'implicit' AND isfinite(value))
    USING (measure, rank, reg_param)
GROUP BY ALL
