"""Train demand models on sales data, evaluate them and apply them."""
