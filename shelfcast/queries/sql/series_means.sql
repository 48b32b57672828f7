SELECT store, product, avg(units) AS series_mean FROM ${training_sales} GROUP BY ALL
