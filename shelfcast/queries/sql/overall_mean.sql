SELECT avg(units) FROM ${training_sales}
