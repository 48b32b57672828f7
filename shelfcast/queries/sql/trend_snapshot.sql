SELECT store, product, max(sale_date) AS last_date,
       avg(units) FILTER (recency <= 7) AS ma_7, avg(units) AS ma_28
FROM ${recent_rows_per_series}
GROUP BY store, product
