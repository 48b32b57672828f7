WITH unfilled_rows AS (
    SELECT dataset_id, sale_date, store, product, price, stock, temperature, ma_7, ma_28, promo,
           month(sale_date)::INTEGER AS month, (isodow(sale_date) - 1)::INTEGER AS weekday,
           if(isodow(sale_date) > 5, 1, 0) AS is_weekend
    FROM ${typed_plans}
    LEFT JOIN ${trend_snapshot} USING (store, product)
)
SELECT * FROM ${filled_rows}
