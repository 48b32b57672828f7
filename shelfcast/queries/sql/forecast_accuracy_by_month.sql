WITH pairs AS (
    SELECT *, coalesce(series_mean, ${overall_mean}) AS baseline
    FROM ${forecast_pairs}
    LEFT JOIN ${series_means} USING (store, product)
)
SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n_pairs,
       avg(abs(forecast - actual)) AS forecast_mae,
       sqrt(avg((forecast - actual) ** 2)) AS forecast_rmse,
       avg(abs(baseline - actual)) AS baseline_mae,
       sqrt(avg((baseline - actual) ** 2)) AS baseline_rmse,
       100 * (1 - forecast_mae / nullif(baseline_mae, 0)) AS mae_reduction_pct,
       100 * (1 - forecast_rmse / nullif(baseline_rmse, 0)) AS rmse_reduction_pct
FROM pairs
GROUP BY month_start
