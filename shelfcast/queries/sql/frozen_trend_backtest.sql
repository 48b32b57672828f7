WITH scored AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month_start,
           coalesce(series_mean, ${overall_mean}) AS baseline
    FROM ${model_rows}
    LEFT JOIN ${series_means} USING (store, product)
    WHERE split <> 'train' AND in_series
), earlier_rows AS (
    SELECT m.store, m.product, m.month_start, s.units
    FROM (SELECT DISTINCT store, product, month_start FROM scored) m
    JOIN daily_sales s ON s.store = m.store AND s.product = m.product
                      AND s.sale_date < m.month_start
    QUALIFY row_number() OVER (PARTITION BY m.store, m.product, m.month_start
                               ORDER BY s.sale_date DESC, s.units DESC NULLS FIRST) <= 28
), forecasts AS (
    SELECT split, units, baseline, coalesce(ma_28, baseline) AS daily,
           coalesce(snapshot, baseline) AS frozen
    FROM scored
    LEFT JOIN (
        SELECT store, product, month_start, avg(units) AS snapshot FROM earlier_rows GROUP BY ALL
    ) USING (store, product, month_start)
), errors AS (
    SELECT split, method, count(forecast) AS n_rows, avg(abs(forecast - units)) AS mae,
           sqrt(avg((forecast - units) ** 2)) AS rmse
    FROM forecasts UNPIVOT INCLUDE NULLS (forecast FOR method IN (baseline, daily, frozen))
    GROUP BY ALL
)
SELECT e.*, 100 * (1 - e.mae / nullif(b.mae, 0)) AS mae_reduction_pct,
       100 * (1 - e.rmse / nullif(b.rmse, 0)) AS rmse_reduction_pct
FROM errors e JOIN errors b ON b.split = e.split AND b.method = 'baseline'
