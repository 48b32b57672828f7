SELECT sale_date, store, product, delivery_id, dataset_id, price, promo, stock, units, temperature,
       revenue, n_deliveries
FROM ${latest_deliveries}
