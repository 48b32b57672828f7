SELECT *,
       if(in_series, avg(units) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL)
           AS ma_7,
       if(in_series, avg(units) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL)
           AS ma_28
FROM (
    SELECT *, sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL AS in_series
    FROM ${finite_sales}
)
WINDOW series AS (
    PARTITION BY store, product ORDER BY sale_date, units, price, promo, stock, temperature
)
