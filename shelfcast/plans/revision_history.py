"""Batch job that tracks every version of a sales record with its validity period (SCD Type 2)."""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfcast.config import DEFAULT_RULES, CleaningRules
from shelfcast.operators.cleaning import has_day_key, parse_fields
from shelfcast.operators.deliveries import build_day_key_filter, get_invalid_deliveries
from shelfcast.operators.revisions import VERSIONED_COLUMNS, with_versions
from shelfcast.schema import DAY_KEY, DELIVERY_SCHEMA, SALES_SCHEMA
from shelfcast.sources.batch_log import KeyedLog
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import quarantine

_DELIVERED_SCHEMA = StructType(
    [*DELIVERY_SCHEMA, *[SALES_SCHEMA[name] for name in (*DAY_KEY, *VERSIONED_COLUMNS)]]
)
_STORED_SCHEMA = (
    StructType(list(_DELIVERED_SCHEMA))
    .add("version", "integer")
    .add("valid_to", "timestamp")
)


class RevisionHistory:
    """Version history stored under `root`. Loads are idempotent and order-independent.

    Deliveries with unchanged values are also retained: an out-of-order load can insert a delivery
    between two identical ones, turning the second into a new version.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        key_columns = [*DAY_KEY, "delivery_id"]
        self._log = KeyedLog(
            spark, posixpath.join(root, "deliveries"), _STORED_SCHEMA, key_columns
        )
        self._quarantine_path = posixpath.join(root, "quarantine")
        self._rules = rules

    def load(self, feed: DataFrame) -> None:
        """Load a raw feed, writing only new deliveries and those whose version or validity changes."""
        quarantine(
            get_invalid_deliveries(feed, self._rules),
            self._quarantine_path,
            ["delivery_id"],
        )
        parsed = parse_fields(feed.select(_DELIVERED_SCHEMA.fieldNames()), self._rules)
        incoming = checkpoint(parsed.filter(has_day_key()))
        existing = checkpoint(
            self._log.read(build_day_key_filter(incoming.select(DAY_KEY)))
        )
        versioned = with_versions(
            existing.select(incoming.columns).union(incoming).distinct()
        )
        changed = versioned.select(existing.columns).subtract(existing)
        self._log.update(self._log.next_batch_id(), lambda: changed)

    def versions(self) -> DataFrame:
        """Return all versions, each valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""
        valid_from = col("received_at").alias("valid_from")
        versioned = self._log.read().filter(col("version").isNotNull())
        return versioned.select(
            *DAY_KEY,
            "version",
            "delivery_id",
            valid_from,
            "valid_to",
            *VERSIONED_COLUMNS
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the versions that were valid at `timestamp`."""
        not_expired = col("valid_to").isNull() | (col("valid_to") > timestamp)
        return self.versions().filter((col("valid_from") <= timestamp) & not_expired)
