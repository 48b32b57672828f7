SELECT store, product,
       (row_number() OVER (PARTITION BY store, product
                           ORDER BY sale_date DESC, units DESC NULLS FIRST))::INTEGER AS recency,
       sale_date, units
FROM ${series_rows}
QUALIFY recency <= 28
