WITH priced AS MATERIALIZED (
    SELECT * FROM ${training_sales}
    WHERE store IS NOT NULL AND product IS NOT NULL AND units > 0 AND price > 0
)
SELECT store, product, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
       CASE WHEN n_prices = 1 THEN NULL WHEN count(DISTINCT units) = 1 THEN 0
            ELSE regr_slope(ln(units), ln(price)) END AS elasticity,
       CASE WHEN n_prices > 1 THEN regr_intercept(ln(units), ln(price)) END AS intercept
FROM priced
GROUP BY store, product
