SELECT sale_date, store, product, units, ma_7, ma_28 FROM ${trended_sales}
