WITH RECURSIVE planned AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY store, product ORDER BY sale_date))::INTEGER AS step
    FROM (SELECT DISTINCT store, product, sale_date FROM ${typed_plans})
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL
), history AS MATERIALIZED (
    SELECT store, product, list(units::DOUBLE ORDER BY recency DESC) AS entries
    FROM ${recent_rows_per_series}
    GROUP BY ALL
), rolled AS (
    SELECT store, product, 0 AS step, coalesce(entries, []) AS entries, ${overall_mean} AS fallback
    FROM planned LEFT JOIN history USING (store, product)
    WHERE planned.step = 1
    UNION ALL
    SELECT r.store, r.product, p.step,
           entries || [if(x < 0, 0, x) FOR x IN [coalesce(list_avg(entries[-7:]), fallback)]],
           fallback
    FROM rolled r
    JOIN planned p ON p.store = r.store AND p.product = r.product AND p.step = r.step + 1
)
SELECT store, product, sale_date, step, entries[-1] AS predicted_units
FROM planned JOIN rolled USING (store, product, step)
