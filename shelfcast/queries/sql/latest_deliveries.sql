SELECT *, count(*) OVER same_key AS n_deliveries
FROM ${clean_deliveries}
WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
WINDOW same_key AS (PARTITION BY sale_date, store, product)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, delivery_id DESC) = 1
