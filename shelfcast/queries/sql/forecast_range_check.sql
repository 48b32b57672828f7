WITH forecasts AS (
    SELECT product, predicted_units AS forecast FROM forecast_log WHERE isfinite(predicted_units)
)
SELECT 'all' AS scope, NULL::VARCHAR AS product, count(forecast) AS n_forecasts,
       min(forecast) AS forecast_min, max(forecast) AS forecast_max,
       low AS history_min, high AS history_max,
       if(low IS NULL, NULL, count(*) FILTER (forecast < low OR forecast > high)) AS n_outside
FROM (SELECT min(units) AS low, max(units) AS high FROM daily_sales)
LEFT JOIN forecasts ON true
GROUP BY low, high
UNION ALL
SELECT 'product', product, count(*), min(forecast), max(forecast), low, high,
       if(low IS NULL, NULL, count(*) FILTER (forecast < low OR forecast > high))
FROM forecasts
LEFT JOIN (SELECT product, min(units) AS low, max(units) AS high FROM daily_sales GROUP BY ALL)
    USING (product)
WHERE product IS NOT NULL
GROUP BY product, low, high
