WITH known AS (
    SELECT product, category AS known_category
    FROM daily_sales
    WHERE category IS NOT NULL
    GROUP BY product, category
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1
)
SELECT delivery_id, received_at, dataset_id, sale_date, store, product,
       coalesce(known_category, category) AS category,
       price, promo, stock, units, temperature, revenue
FROM ${typed_deliveries} LEFT JOIN known USING (product)
