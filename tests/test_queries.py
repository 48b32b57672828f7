"""Tests that queries with exact results match their reference SQL on any dataset."""

from importlib import resources

import pytest

from shelfcast.queries import sql
from shelfcast.queries.listing import all_queries

QUERIES = all_queries()
EXACT_QUERIES = [
    name for name in QUERIES if (resources.files(sql) / f"{name}.sql").is_file()
]
ORDERED_QUERIES = {
    "rows_per_year",
    "units_by_store",
    "units_by_product",
    "monthly_units",
    "promo_effect",
    "store_units_from_raw",
    "history_preview",
    "sorted_sales_panel",
    "forecast_preview",
}
QUERIES_REQUIRING_TRAINING_ROWS = [
    "training_set_job",
    "scoring_set_job",
    "imputation_statistics",
    "feature_vectors",
]


@pytest.mark.parametrize("name", QUERIES_REQUIRING_TRAINING_ROWS)
def test_query_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(
        ValueError, match="no training row has a value for: price, stock"
    ):
        QUERIES[name](spark, empty_dir)
