WITH sides AS (
    SELECT 'train' AS side, price, promo, stock, temperature FROM ${training_sales}
    UNION ALL
    SELECT 'scoring', price, promo, stock, temperature FROM ${typed_plans}
), bounded AS (
    SELECT *, min(value) FILTER (side = 'train') OVER (PARTITION BY feature) AS low,
              max(value) FILTER (side = 'train') OVER (PARTITION BY feature) AS high
    FROM sides UNPIVOT INCLUDE NULLS (value FOR feature IN (price, promo, stock, temperature))
)
SELECT feature,
       avg((value IS NULL)::INTEGER) FILTER (side = 'train') AS train_missing_share,
       avg((value IS NULL)::INTEGER) FILTER (side = 'scoring') AS scoring_missing_share,
       avg(value) FILTER (side = 'train') AS train_mean,
       avg(value) FILTER (side = 'scoring') AS scoring_mean,
       if(count(low) > 0, count(*) FILTER (value < low OR value > high), NULL) AS n_outside
FROM (SELECT unnest(['price', 'promo', 'stock', 'temperature']) AS feature)
LEFT JOIN bounded USING (feature)
GROUP BY feature
