WITH unfilled_rows AS (
    SELECT split, sale_date, store, product, price, stock, temperature, ma_7, ma_28,
           promo, month, weekday, is_weekend, units
    FROM ${model_rows}
)
SELECT * FROM ${filled_rows}
