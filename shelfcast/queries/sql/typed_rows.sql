-- Types the text columns of a relation called raw_rows. Other columns pass through.
WITH trimmed AS (
    SELECT * EXCLUDE (category, price, promo, stock, units, temperature, revenue),
           trim(COLUMNS(['category', 'price', 'promo', 'stock', 'units', 'temperature', 'revenue']),
                ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
    FROM raw_rows
), numeric AS (
    SELECT * EXCLUDE (price, stock, units, temperature, revenue),
           [try_cast(text AS DOUBLE)
            FOR text IN [COLUMNS(['price', 'stock', 'units', 'temperature', 'revenue'])]
            IF regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(text AS DOUBLE))][1]
    FROM trimmed
)
SELECT * REPLACE (
    nullif(dataset_id, '') AS dataset_id,
    CASE WHEN contains(sale_date, '0000') THEN NULL
         WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(sale_date, '%Y-%m-%d')
         WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(sale_date, '%d/%m/%Y') END::DATE AS sale_date,
    nullif(store, '') AS store,
    nullif(product, '') AS product,
    nullif(lower(category), '') AS category,
    nullif(price, -99) AS price,
    CASE WHEN lower(promo) IN ('1', 'sim') THEN 1
         WHEN lower(promo) IN ('0', 'nao') THEN 0 END AS promo,
    nullif(stock, 9999) AS stock,
    try_cast(trunc(units) AS INTEGER) AS units
)
FROM numeric
