WITH without_nan AS (
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price,
        if(isnan(stock), NULL, stock) AS stock,
        if(isnan(temperature), NULL, temperature) AS temperature,
        if(isnan(revenue), NULL, revenue) AS revenue
    )
    FROM daily_sales
), missing AS (
    SELECT count(*) - count(COLUMNS(*)) FROM without_nan
)
SELECT column_name, n_missing, (SELECT count(*) FROM daily_sales) AS n_rows, 11 AS n_columns,
       (SELECT min(sale_date) FROM daily_sales) AS first_date,
       (SELECT max(sale_date) FROM daily_sales) AS last_date
FROM missing UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
