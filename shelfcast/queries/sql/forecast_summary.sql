SELECT count(*) AS n_values, avg(predicted_units) AS mean_units,
       stddev_samp(predicted_units) AS stddev_units, min(predicted_units) AS min_units,
       quantile_cont(predicted_units, 0.25) AS q1, quantile_cont(predicted_units, 0.5) AS median,
       quantile_cont(predicted_units, 0.75) AS q3, max(predicted_units) AS max_units
FROM forecast_log
WHERE isfinite(predicted_units)
