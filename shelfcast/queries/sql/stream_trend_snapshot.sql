WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY store, product
                                 ORDER BY sale_date DESC, units DESC NULLS FIRST) AS recency
    FROM ${upsert_sales_feed}
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
)
SELECT store, product, max(sale_date) AS last_date,
       avg(units) FILTER (recency <= 7) AS ma_7, avg(units) FILTER (recency <= 28) AS ma_28
FROM recent
GROUP BY store, product
