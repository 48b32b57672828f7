WITH train AS (FROM ${training_sales}),
slots (block, feature, n_train_rows) AS (
    VALUES (1, 'price', NULL), (2, 'stock', NULL), (3, 'temperature', NULL), (4, 'ma_7', NULL),
           (5, 'ma_28', NULL), (8, 'promo', NULL), (9, 'month', NULL), (10, 'weekday', NULL),
           (11, 'is_weekend', NULL)
    UNION ALL
    SELECT 6, 'store=' || store, count(*) FROM train WHERE store IS NOT NULL GROUP BY store
    UNION ALL
    SELECT 7, 'product=' || product, count(*) FROM train WHERE product IS NOT NULL GROUP BY product
)
SELECT (row_number() OVER (ORDER BY block, feature) - 1)::INTEGER AS slot, feature, n_train_rows
FROM slots
