WITH distinct_rows AS (
    SELECT dataset_id, sale_date, store, product, price, promo, stock, units, temperature, revenue,
           count(*) AS copies
    FROM ${typed_history}
    GROUP BY ALL
)
SELECT store, count(*) AS n_rows, sum(units)::BIGINT AS total_units,
       sum(units * copies)::BIGINT AS raw_units
FROM distinct_rows
GROUP BY store
ORDER BY total_units DESC NULLS LAST, store NULLS LAST
