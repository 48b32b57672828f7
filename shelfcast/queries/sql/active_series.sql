-- The exact counts that approx_active_series estimates.
SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT store) AS stores, count(DISTINCT product) AS products,
       count(DISTINCT (store, product)) AS series
FROM ${typed_history}
WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
GROUP BY ROLLUP (month_start)
HAVING count(*) > 0
