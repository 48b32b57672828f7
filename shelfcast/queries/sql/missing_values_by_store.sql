WITH counts AS (
    SELECT store, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n_rows,
           count(*) - count(price) AS missing_price, count(*) - count(promo) AS missing_promo,
           count(*) - count(stock) AS missing_stock,
           count(*) - count(temperature) AS missing_temperature
    FROM ${finite_sales}
    WHERE store IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, missing_stock / n_rows AS stock_share,
       (SELECT sum(o.missing_stock) / sum(o.n_rows) FROM counts o
        WHERE o.month_start = c.month_start AND o.store <> c.store) AS other_stores_share
FROM counts c
