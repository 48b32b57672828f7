WITH gaps AS (
    SELECT units, coalesce(series_mean, ${overall_mean}) AS usual,
           unnest([if(price IS NULL, 'price', NULL), if(promo IS NULL, 'promo', NULL),
                   if(stock IS NULL, 'stock', NULL), if(temperature IS NULL, 'temperature', NULL)])
               AS feature
    FROM ${training_sales} LEFT JOIN ${series_means} USING (store, product)
)
SELECT feature, count(units) AS n_missing, avg(units) AS avg_units, avg(usual) AS usual_units,
       100 * (avg_units / nullif(usual_units, 0) - 1) AS difference_pct
FROM (SELECT unnest(['price', 'promo', 'stock', 'temperature']) AS feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
