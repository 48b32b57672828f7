WITH stores AS (
    SELECT dataset_id, store, sum(units)::BIGINT AS total
    FROM daily_sales
    WHERE store IS NOT NULL AND units IS NOT NULL
    GROUP BY ALL
)
SELECT dataset_id, count(*) AS n_stores,
       first(store ORDER BY total DESC, store) AS best_store, max(total) AS best_units,
       first(store ORDER BY total, store) AS worst_store, min(total) AS worst_units,
       CASE WHEN worst_units > 0 THEN 100 * (best_units / worst_units - 1) END AS spread_pct
FROM stores
GROUP BY dataset_id
