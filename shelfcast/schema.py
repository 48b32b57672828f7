"""Column names, keys and schemas shared by every job."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema with a string field for each of the given columns."""
    return StructType([StructField(name, StringType()) for name in columns])


SALES_SCHEMA = (
    StructType()
    .add("dataset_id", "string")  # the retail chain
    .add("sale_date", "date")
    .add("store", "string")
    .add("product", "string")
    .add("category", "string")
    .add("price", "double")  # planned unit price after discount
    .add("promo", "integer")  # planned promotion, 0 or 1
    .add("stock", "double")  # opening inventory in units
    .add("units", "integer")  # units sold, the forecast target
    .add("temperature", "double")  # forecast temperature in degrees Celsius
    .add("revenue", "double")  # known only at closing, so never used as a feature
)
SALES_COLUMNS = SALES_SCHEMA.fieldNames()

# Plan records contain all columns that are known before the store opens.
PLAN_COLUMNS = [name for name in SALES_COLUMNS if name not in ("units", "revenue")]

SERIES_KEY = ["store", "product"]
DAY_KEY = ["sale_date", *SERIES_KEY]
FORECAST_KEY = ["dataset_id", *DAY_KEY]

RAW_HISTORY_SCHEMA = build_string_schema(SALES_COLUMNS)
RAW_PLAN_SCHEMA = build_string_schema(PLAN_COLUMNS)

DELIVERY_SCHEMA = (
    StructType().add("delivery_id", "long").add("received_at", "timestamp")
)
FEED_SCHEMA = StructType(DELIVERY_SCHEMA.fields + RAW_HISTORY_SCHEMA.fields)

FORECAST_LOG_SCHEMA = (
    StructType()
    .add("issued_on", "date")
    .add("dataset_id", "string")
    .add("sale_date", "date")
    .add("store", "string")
    .add("product", "string")
    .add("predicted_units", "double")
)

LINES_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("line_text", "string")
)

# Mappings from column name to CSV header, one per export language.
ENGLISH_HEADERS = {name: name for name in [*SALES_COLUMNS, "predicted_units"]}
PORTUGUESE_HEADERS = {
    "dataset_id": "dataset_id",
    "sale_date": "data",
    "store": "loja",
    "product": "produto",
    "category": "categoria",
    "price": "preco",
    "promo": "promocao",
    "stock": "estoque",
    "units": "quantidade_vendida",
    "temperature": "temperatura_prevista",
    "revenue": "receita_final",
    "predicted_units": "quantidade_prevista",
}
# Portuguese headers for report columns that are not in the sales schema.
PORTUGUESE_REPORT_HEADERS = {
    "rows_per_year": {"year": "ano", "n_rows": "registros"},
    "units_by_store": {"total_units": "total_vendido"},
    "units_by_product": {"total_units": "total_vendido"},
    "monthly_units": {"month_start": "mes", "total_units": "total_vendido"},
    "quality_report": {
        "n_rows": "total_linhas",
        "null_price": "preco_nulo",
        "null_stock": "estoque_nulo",
        "null_temperature": "temperatura_nula",
        "null_promo": "promocao_nula",
        "null_category": "categoria_nula",
        "negative_units": "quantidade_negativa",
    },
    "promo_effect": {"avg_units": "media_vendida", "n_rows": "n_registros"},
}
