WITH deliveries AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received_utc FROM ${typed_deliveries}
)
SELECT date_trunc('hour', received_utc) AS hour_start, count(*) AS n_deliveries,
       count(*) FILTER (sale_date IS NULL OR store IS NULL OR product IS NULL) AS n_bad_key,
       count(*) FILTER (received_utc::DATE - sale_date > 1) AS n_late,
       count(*) - count(price) AS null_price, count(*) - count(stock) AS null_stock,
       count(*) - count(temperature) AS null_temperature, count(*) - count(promo) AS null_promo,
       count(*) FILTER (units < 0) AS negative_units
FROM deliveries
GROUP BY hour_start
