WITH candidates AS (
    SELECT units, price, promo, stock, temperature, revenue, ma_7, ma_28, month, weekday,
           is_weekend, if(price > 0, revenue / price, NULL) AS revenue_per_price
    FROM ${model_rows}
    WHERE split = 'train'
), pairs AS (
    FROM candidates UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE units)))
)
SELECT feature, count(value) AS n_rows,
       if(count(DISTINCT value) > 1 AND count(DISTINCT units) > 1, corr(value, units), NULL)
           AS correlation,
       feature NOT LIKE 'revenue%' AS known_before_sale
FROM (SELECT unnest(['price', 'promo', 'stock', 'temperature', 'revenue', 'ma_7', 'ma_28', 'month',
                     'weekday', 'is_weekend', 'revenue_per_price']) AS feature)
LEFT JOIN pairs USING (feature)
GROUP BY feature
