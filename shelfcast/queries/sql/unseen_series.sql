WITH train AS (FROM ${training_sales}),
planned AS (
    SELECT store, product, count(*) AS n_planned
    FROM scoring_raw
    WHERE store <> '' AND product <> ''
    GROUP BY ALL
)
SELECT p.*,
       EXISTS (FROM train t WHERE t.store = p.store) AS store_seen,
       EXISTS (FROM train t WHERE t.product = p.product) AS product_seen,
       EXISTS (FROM ${series_rows} s WHERE s.store = p.store AND s.product = p.product)
           AS has_history
FROM planned p ANTI JOIN train USING (store, product)
