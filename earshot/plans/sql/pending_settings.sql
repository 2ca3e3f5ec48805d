-- The settings of both grids without a finished run.
WITH grid AS (
    SELECT
        'implicit' AS model,
        row_number() OVER (ORDER BY rank, reg_param, alpha)::INTEGER AS grid_pos,
        rank,
        reg_param::DOUBLE AS reg_param,
        alpha::DOUBLE AS alpha
    FROM
        (VALUES (10), (15), (20), (30)) AS ranks (rank),
        (VALUES (0.1), (0.5), (1)) AS reg_params (reg_param),
        (VALUES (1), (5), (10)) AS alphas (alpha)
    UNION ALL
    SELECT 'explicit', row_number() OVER (ORDER BY reg_param, rank)::INTEGER, rank, reg_param, NULL
    FROM
        (VALUES (0.2), (0.25), (0.3), (0.4)) AS reg_params (reg_param),
        (VALUES (8), (10), (12), (16), (20)) AS ranks (rank)
),
runs AS (
    SELECT
        *,
        if(model = 'implicit', isfinite(mean_ap) AND isfinite(precision_at_500), isfinite(rmse))
            AS finished
    FROM tuning_runs
)
SELECT grid.*, count(run_id) AS n_failed
FROM grid
LEFT JOIN runs
    ON runs.model = grid.model
    AND runs.rank = grid.rank
    AND runs.reg_param = grid.reg_param
    AND (runs.alpha = grid.alpha OR grid.model = 'explicit')
GROUP BY ALL
HAVING count(*) FILTER (finished) = 0
