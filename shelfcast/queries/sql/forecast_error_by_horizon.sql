SELECT (sale_date - issued_on)::INTEGER AS horizon_days, count(*) AS n_forecasts,
       count(*) - count(actual) AS n_unmatched, avg(abs(predicted_units - actual)) AS mae,
       sqrt(avg((predicted_units - actual) ** 2)) AS rmse, avg(predicted_units - actual) AS bias
FROM (SELECT DISTINCT * FROM forecast_log)
LEFT JOIN ${daily_actuals} USING (sale_date, store, product)
WHERE isfinite(predicted_units)
  AND sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
GROUP BY horizon_days
