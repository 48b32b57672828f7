SELECT issued_on, count(*) AS n_rows,
       count(*) - count(DISTINCT (dataset_id, sale_date, store, product)) AS n_repeated,
       count(*) FILTER (isfinite(predicted_units) IS NOT TRUE) AS n_missing,
       count(*) FILTER (isfinite(predicted_units) AND predicted_units < 0) AS n_negative,
       n_repeated + n_missing + n_negative = 0 AS passed
FROM forecast_log
GROUP BY issued_on
