SELECT CASE grouping(dataset_id, store) WHEN 0 THEN 'store' WHEN 1 THEN 'chain' ELSE 'all' END
           AS level,
       dataset_id, store, count(*) AS n_rows, count(*) - count(revenue) AS n_missing,
       coalesce(sum(revenue), 0) AS recorded_revenue,
       coalesce(sum(units * price) FILTER (revenue IS NULL), 0) AS estimated_revenue
FROM ${finite_sales}
GROUP BY ROLLUP (dataset_id, store)
HAVING count(*) > 0
