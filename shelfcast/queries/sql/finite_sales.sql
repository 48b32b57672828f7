SELECT * REPLACE (
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(stock), stock, NULL) AS stock,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(revenue), revenue, NULL) AS revenue
)
FROM daily_sales
