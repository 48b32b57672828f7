WITH days AS (
    SELECT sale_date, store, product, min(stock) AS stock
    FROM ${typed_plans}
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
SELECT store, product, ma_28 AS daily_demand, count(*) AS n_days,
       count(*) - count(stock) AS n_unknown_stock,
       if(ma_28 IS NULL, NULL, count(*) FILTER (stock < ma_28)) AS n_short_days,
       if(ma_28 IS NULL, NULL, coalesce(sum(ma_28 - stock) FILTER (stock < ma_28), 0))
           AS shortfall_units
FROM days LEFT JOIN ${trend_snapshot} USING (store, product)
GROUP BY store, product, ma_28
