WITH counts AS (
    SELECT count(*) FILTER (field = 'sale_date' AND kept AND text LIKE '%/%') AS date_day_first,
           count(*) FILTER (field = 'sale_date' AND NOT kept) AS date_unusable,
           count(*) FILTER (field = 'price' AND sentinel) AS price_sentinel,
           count(*) FILTER (field = 'stock' AND sentinel) AS stock_sentinel,
           count(*) FILTER (field = 'promo' AND lower(core) IN ('sim', 'nao')) AS promo_word,
           count(*) FILTER (field = 'category' AND kept AND lower(core) <> text) AS category_untidy,
           count(*) FILTER (field = 'category' AND core = '') AS category_missing,
           count(*) FILTER (field = 'price' AND core = '') AS price_missing,
           count(*) FILTER (field = 'promo' AND core = '') AS promo_missing,
           count(*) FILTER (field = 'stock' AND core = '') AS stock_missing,
           count(*) FILTER (field = 'temperature' AND core = '') AS temperature_missing,
           count(*) FILTER (field = 'revenue' AND core = '') AS revenue_missing
    FROM ${raw_values}
)
SELECT defect, n_rows, n_rows / (SELECT nullif(count(*), 0) FROM history_raw) AS share
FROM counts UNPIVOT (n_rows FOR defect IN (COLUMNS(*)))
