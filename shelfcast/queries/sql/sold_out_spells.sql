WITH days AS (
    SELECT store, product, sale_date, sum(units) AS units
    FROM ${series_rows}
    WHERE isfinite(stock) AND units >= stock
    GROUP BY ALL
), starts AS (
    SELECT *, lag(sale_date) OVER (PARTITION BY store, product ORDER BY sale_date)
              IS DISTINCT FROM sale_date - 1 AS opens_spell
    FROM days
), spells AS (
    SELECT *, max(sale_date) FILTER (opens_spell)
              OVER (PARTITION BY store, product ORDER BY sale_date) AS start_date
    FROM starts
)
SELECT store, product, start_date, max(sale_date) AS end_date, count(*)::INTEGER AS n_days,
       sum(units)::BIGINT AS total_units
FROM spells
GROUP BY store, product, start_date
