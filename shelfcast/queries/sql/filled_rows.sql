-- Fills the missing inputs of a relation called unfilled_rows.
WITH learned AS MATERIALIZED (FROM ${imputation_statistics})
SELECT * REPLACE (
    coalesce(price, (SELECT fill_value FROM learned WHERE feature = 'price')) AS price,
    coalesce(stock, (SELECT fill_value FROM learned WHERE feature = 'stock')) AS stock,
    coalesce(temperature, (SELECT fill_value FROM learned WHERE feature = 'temperature'))
        AS temperature,
    coalesce(ma_7, (SELECT fill_value FROM learned WHERE feature = 'ma_7')) AS ma_7,
    coalesce(ma_28, (SELECT fill_value FROM learned WHERE feature = 'ma_28')) AS ma_28,
    coalesce(promo, (SELECT fill_value FROM learned WHERE feature = 'promo'))::INTEGER AS promo
)
FROM unfilled_rows
