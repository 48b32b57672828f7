WITH newest AS (
    SELECT *, if(isfinite(predicted_units), predicted_units, NULL) AS forecast
    FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY dataset_id, sale_date, store, product
                               ORDER BY issued_on DESC, forecast DESC NULLS LAST) = 1
)
SELECT dataset_id, sale_date::VARCHAR AS sale_date, store, product,
       round_even(if(forecast < 0, 0, forecast) * 100, 0) / 100 AS predicted_units
FROM newest
