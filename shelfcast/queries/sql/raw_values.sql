-- One row per raw history row and field: its text, and whether cleaning keeps a value.
WITH fields AS (
    SELECT store, unnest([
        {field: 'sale_date', text: raw.sale_date, kept: sale_date IS NOT NULL},
        {field: 'category', text: raw.category, kept: category IS NOT NULL},
        {field: 'price', text: raw.price, kept: price IS NOT NULL},
        {field: 'promo', text: raw.promo, kept: promo IS NOT NULL},
        {field: 'stock', text: raw.stock, kept: stock IS NOT NULL},
        {field: 'units', text: raw.units, kept: units IS NOT NULL},
        {field: 'temperature', text: raw.temperature, kept: temperature IS NOT NULL},
        {field: 'revenue', text: raw.revenue, kept: revenue IS NOT NULL}
    ], recursive := true)
    FROM ${typed_history}
), trimmed AS (
    SELECT *, trim(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
              AS core
    FROM fields
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(core, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(try_cast(core AS DOUBLE))
                   THEN try_cast(core AS DOUBLE) END AS number
    FROM trimmed
)
SELECT *, coalesce(number = CASE field WHEN 'price' THEN -99 WHEN 'stock' THEN 9999 END, false)
          AS sentinel
FROM numbered
