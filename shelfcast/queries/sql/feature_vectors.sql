WITH slots AS MATERIALIZED (FROM ${feature_slots}),
placed AS (
    SELECT r.*, (SELECT count(*) FROM slots)::INTEGER AS n_slots,
           s.slot AS store_slot, p.slot AS product_slot
    FROM ${training_set_job} r
    LEFT JOIN slots s ON s.feature = 'store=' || r.store
    LEFT JOIN slots p ON p.feature = 'product=' || r.product
)
SELECT split, sale_date, store, product, units, n_slots, store_slot, product_slot,
       len([x FOR x IN [price, stock, temperature, ma_7, ma_28, store_slot, product_slot,
                        promo, month, weekday, is_weekend] IF x <> 0])::INTEGER AS n_nonzero,
       abs(price) + 2 * abs(stock) + 3 * abs(temperature) + 4 * abs(ma_7) + 5 * abs(ma_28)
           + coalesce(store_slot + 1, 0) + coalesce(product_slot + 1, 0)
           + (n_slots - 3) * abs(promo) + (n_slots - 2) * month + (n_slots - 1) * weekday
           + n_slots * is_weekend AS weighted_sum
FROM placed
