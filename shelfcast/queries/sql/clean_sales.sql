SELECT DISTINCT dataset_id, sale_date, store, product, d.category,
                price, promo, stock, units, temperature, revenue
FROM ${typed_history} h
LEFT JOIN ${category_dictionary} d USING (product)
