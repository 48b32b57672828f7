WITH forecasts AS (
    SELECT *, if(sale_date IS NULL, NULL, coalesce(series_mean, ${overall_mean})) AS forecast
    FROM ${typed_plans}
    LEFT JOIN ${series_means} USING (store, product)
)
SELECT dataset_id, sale_date::VARCHAR AS sale_date, store, product,
       round_even(if(forecast < 0, 0, forecast) * 100, 0) / 100 AS predicted_units,
       if(series_mean IS NULL, 'overall', 'series') AS basis
FROM forecasts
