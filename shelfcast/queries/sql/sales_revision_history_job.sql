WITH opening AS (
    SELECT * FROM ${typed_deliveries}
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
    QUALIFY (dataset_id, price, promo, stock, units, temperature, revenue) IS DISTINCT FROM
            lag((dataset_id, price, promo, stock, units, temperature, revenue))
            OVER (PARTITION BY sale_date, store, product ORDER BY received_at, delivery_id)
)
SELECT sale_date, store, product, (row_number() OVER arrival)::INTEGER AS version, delivery_id,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to,
       dataset_id, price, promo, stock, units, temperature, revenue
FROM opening
WINDOW arrival AS (PARTITION BY sale_date, store, product ORDER BY received_at, delivery_id)
