SELECT row_number() OVER (ORDER BY store, product, sale_date, dataset_id, category, price, promo,
                                   stock, units, temperature, revenue) AS position, *
FROM daily_sales
ORDER BY position
