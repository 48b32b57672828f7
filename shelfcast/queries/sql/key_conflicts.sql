-- Wrapping a value in a list makes null count as one more distinct value.
SELECT sale_date, store, product, count(*) AS n_rows,
       min(units) AS min_units, max(units) AS max_units,
       concat_ws(',',
           if(count(DISTINCT [dataset_id]) > 1, 'dataset_id', NULL),
           if(count(DISTINCT [category]) > 1, 'category', NULL),
           if(count(DISTINCT [price]) > 1, 'price', NULL),
           if(count(DISTINCT [promo]) > 1, 'promo', NULL),
           if(count(DISTINCT [stock]) > 1, 'stock', NULL),
           if(count(DISTINCT [units]) > 1, 'units', NULL),
           if(count(DISTINCT [temperature]) > 1, 'temperature', NULL),
           if(count(DISTINCT [revenue]) > 1, 'revenue', NULL)) AS differing
FROM ${series_rows}
GROUP BY sale_date, store, product
HAVING count(*) > 1
