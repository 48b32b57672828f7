"""Version history (SCD Type 2) of delivered daily sales records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfcast.operators.deliveries import ARRIVAL_ORDER
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.schema import DAY_KEY

VERSIONED_COLUMNS = [
    "dataset_id",
    "price",
    "promo",
    "stock",
    "units",
    "temperature",
    "revenue",
]


def with_versions(deliveries: DataFrame) -> DataFrame:
    """Add `version` and `valid_to` to parsed, deduplicated deliveries with non-null keys.

    A delivery starts a new version, numbered from 1 per key, unless the previous one has the
    same values; then both columns are null. `valid_to` is when the next version arrived.
    Adjacent rows are self-joined on global row numbers, so no task needs all rows of a key.
    """
    current_values = struct(*DAY_KEY, *VERSIONED_COLUMNS)
    numbered = add_row_numbers(deliveries.orderBy(*DAY_KEY, *ARRIVAL_ORDER), "place")
    previous = numbered.select(
        (col("place") + 1).alias("place"), current_values.alias("previous")
    )
    changes = numbered.join(previous, "place", "left").filter(
        ~current_values.eqNullSafe(col("previous"))
    )
    numbered_changes = add_row_numbers(
        changes.select("place", *DAY_KEY, "received_at").orderBy("place"), "n"
    )

    first_changes = numbered_changes.groupBy(DAY_KEY).agg(F.min("n").alias("first"))
    next_changes = numbered_changes.select(
        *DAY_KEY, (col("n") - 1).alias("n"), "received_at"
    )
    version = (col("n") - col("first") + 1).cast("int")
    versions = (
        numbered_changes.drop("received_at")
        .join(first_changes, DAY_KEY)
        .join(next_changes, [*DAY_KEY, "n"], "left")
        .select("place", version.alias("version"), col("received_at").alias("valid_to"))
    )
    return numbered.join(versions, "place", "left").drop("place")
