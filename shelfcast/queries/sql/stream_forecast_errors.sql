WITH scored AS (
    SELECT sale_date, units, coalesce(series_mean, ${overall_mean}) AS baseline,
           coalesce(ma_28, series_mean, ${overall_mean}) AS trend
    FROM ${latest_deliveries}
    LEFT JOIN ${series_means} USING (store, product)
    LEFT JOIN ${trend_snapshot} USING (store, product)
    WHERE year(sale_date) >= 2027 AND units IS NOT NULL
)
SELECT sale_date, count(*) AS n_rows,
       avg(abs(baseline - units)) AS baseline_mae,
       sqrt(avg((baseline - units) ** 2)) AS baseline_rmse,
       avg(abs(trend - units)) AS trend_mae,
       sqrt(avg((trend - units) ** 2)) AS trend_rmse
FROM scored
GROUP BY sale_date
