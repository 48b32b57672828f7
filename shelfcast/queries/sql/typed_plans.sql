WITH raw_rows AS (
    SELECT dataset_id, sale_date, store, product, category, price, promo, stock, temperature,
           NULL::VARCHAR AS units, NULL::VARCHAR AS revenue
    FROM scoring_raw
)
SELECT * FROM ${typed_rows}
