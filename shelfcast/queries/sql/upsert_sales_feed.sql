WITH winners AS (
    SELECT * EXCLUDE (delivery_id, received_at, n_deliveries) FROM ${latest_deliveries}
)
SELECT *, 'kept' AS outcome FROM daily_sales ANTI JOIN winners USING (sale_date, store, product)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN daily_sales USING (sale_date, store, product)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN daily_sales USING (sale_date, store, product)
