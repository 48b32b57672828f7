SELECT if(grouping(product) = 1, 'all', 'product') AS scope, product,
       count(*) FILTER (promo = 0) AS n_regular,
       count(*) FILTER (promo = 1) AS n_promo,
       avg(units) FILTER (promo = 0) AS avg_regular,
       avg(units) FILTER (promo = 1) AS avg_promo,
       100 * (avg_promo / nullif(avg_regular, 0) - 1) AS lift_pct
FROM daily_sales
WHERE promo IN (0, 1) AND units IS NOT NULL
GROUP BY ROLLUP (product)
HAVING grouping(product) = 1 OR product IS NOT NULL
