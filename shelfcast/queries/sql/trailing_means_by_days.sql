SELECT d.store, d.product, d.sale_date,
       count(units) FILTER (d.sale_date - s.sale_date <= 7) AS n_7,
       avg(units) FILTER (d.sale_date - s.sale_date <= 7) AS ma_7,
       count(units) AS n_28, avg(units) AS ma_28
FROM (SELECT DISTINCT store, product, sale_date FROM ${series_rows}) d
LEFT JOIN daily_sales s ON s.store = d.store AND s.product = d.product
                       AND s.sale_date BETWEEN d.sale_date - 28 AND d.sale_date - 1
GROUP BY d.store, d.product, d.sale_date
