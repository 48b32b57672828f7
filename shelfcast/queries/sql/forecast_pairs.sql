SELECT sale_date, store, product, predicted_units AS forecast, actual
FROM forecast_log JOIN ${daily_actuals} USING (sale_date, store, product)
WHERE isfinite(predicted_units)
QUALIFY row_number() OVER (PARTITION BY sale_date, store, product
                           ORDER BY issued_on DESC, predicted_units DESC) = 1
