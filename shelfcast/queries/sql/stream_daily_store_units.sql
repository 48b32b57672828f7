SELECT store, sale_date, count(*) AS n_products, sum(units)::BIGINT AS total_units
FROM ${latest_deliveries}
GROUP BY ALL
