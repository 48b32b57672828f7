SELECT (row_number() OVER (ORDER BY store, product, sale_date, dataset_id))::INTEGER AS position, *
FROM ${publish_forecasts}
ORDER BY position
LIMIT 10
