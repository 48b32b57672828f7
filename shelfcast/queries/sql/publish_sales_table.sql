WITH filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM daily_sales)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))
), listed (column_name, position, data_type) AS (
    VALUES ('dataset_id', 1, 'string'), ('sale_date', 2, 'date'), ('store', 3, 'string'),
           ('product', 4, 'string'), ('category', 5, 'string'), ('price', 6, 'double'),
           ('promo', 7, 'int'), ('stock', 8, 'double'), ('units', 9, 'int'),
           ('temperature', 10, 'double'), ('revenue', 11, 'double')
)
SELECT listed.*, (SELECT count(*) FROM daily_sales) AS n_rows, n_filled
FROM listed JOIN filled USING (column_name)
