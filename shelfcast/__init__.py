"""Retail sales cleaning, reporting and demand forecasting on Apache Spark."""
