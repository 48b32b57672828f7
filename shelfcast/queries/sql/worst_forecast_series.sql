WITH errors AS (
    SELECT store, product, count(*) AS n_pairs, avg(actual) AS mean_actual,
           avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS bias
    FROM ${forecast_pairs}
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY mae DESC, store, product))::INTEGER AS position, *
FROM errors
ORDER BY 1
LIMIT 20
