WITH dated AS (
    SELECT store, (isodow(sale_date) - 1)::INTEGER AS weekday, units,
           avg(units) OVER (PARTITION BY store) AS store_mean
    FROM daily_sales
    WHERE sale_date IS NOT NULL AND units IS NOT NULL
)
SELECT store, weekday, count(*) AS n_rows, avg(units) AS avg_units,
       avg(units) / nullif(store_mean, 0) AS weekday_index
FROM dated
GROUP BY store, weekday, store_mean
