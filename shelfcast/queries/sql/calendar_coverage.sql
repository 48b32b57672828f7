WITH steps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store, product ORDER BY sale_date) - 1
              AS gap
    FROM ${series_rows}
)
SELECT store, product, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) AS n_rows, count(DISTINCT sale_date) AS n_days,
       coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS missing_days,
       count(*) FILTER (gap > 0) AS n_gaps,
       coalesce(max(gap) FILTER (gap > 0), 0)::INTEGER AS longest_gap
FROM steps
GROUP BY store, product
